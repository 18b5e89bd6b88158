counted AS (
  SELECT country, genre, CAST(count(*) AS BIGINT) AS num_movies
  FROM (SELECT DISTINCT movie_id, country, genre FROM fact) f
  WHERE country IS NOT NULL AND genre IS NOT NULL AND country <> ''
  GROUP BY country, genre
),
result AS (
  SELECT country, genre, num_movies,
    CAST(rank() OVER (PARTITION BY country ORDER BY num_movies DESC) AS INTEGER) AS num_movies_rank
  FROM counted
  QUALIFY num_movies_rank <= 10
)
