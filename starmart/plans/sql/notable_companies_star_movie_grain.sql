threshold AS (
  SELECT avg(r.total_votes) AS t FROM (SELECT DISTINCT movie_id, genre, rating_key FROM fact WHERE rating_key IS NOT NULL AND genre IS NOT NULL) f JOIN ratings_now r ON r.title_id = f.rating_key
),
popular_films AS (
  SELECT DISTINCT f.movie_id FROM fact f JOIN ratings_now r ON r.title_id = f.rating_key
  WHERE r.total_votes > (SELECT t FROM threshold)
),
result AS (
  SELECT production_company, CAST(count(*) AS BIGINT) AS num_movies
  FROM (SELECT DISTINCT movie_id, production_company FROM dim_movies_rows
        WHERE production_company IS NOT NULL
          AND rank > (SELECT avg(rank) FROM dim_movies_rows)) c
  WHERE movie_id IN (SELECT movie_id FROM popular_films)
  GROUP BY production_company
  HAVING count(*) > 10
)
