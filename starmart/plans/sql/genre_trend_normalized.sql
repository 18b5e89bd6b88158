joined AS (
  SELECT m.year, CAST(m.year // 10 * 10 AS VARCHAR) || 's' AS decade_released
  FROM movies m
  JOIN film_countries c ON c.movie_id = m.movie_id
  JOIN movies_genres g ON g.movie_id = m.movie_id
  WHERE lower(c.country) = lower('USA') AND lower(g.genre) = lower('Horror')
),
result AS (
  SELECT decade_released, year, CAST(GROUPING(decade_released, year) AS INTEGER) AS grouping_id,
    CAST(count(*) AS BIGINT) AS num_movies
  FROM joined GROUP BY ROLLUP (decade_released, year) HAVING count(*) > 0
)
