counted AS (
  SELECT c.country, g.genre, CAST(count(*) AS BIGINT) AS num_movies
  FROM movies m
  JOIN film_countries c ON c.movie_id = m.movie_id
  JOIN movies_genres g ON g.movie_id = m.movie_id
  WHERE c.country IS NOT NULL AND c.country <> ''
  GROUP BY c.country, g.genre
),
result AS (
  SELECT country, genre, num_movies,
    CAST(rank() OVER (PARTITION BY country ORDER BY num_movies DESC) AS INTEGER) AS num_movies_rank
  FROM counted
  QUALIFY num_movies_rank <= 10
)
