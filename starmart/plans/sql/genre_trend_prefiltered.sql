joined AS (
  SELECT m.year, CAST(m.year // 10 * 10 AS VARCHAR) || 's' AS decade_released
  FROM (SELECT movie_id, country, genre FROM fact) f JOIN films m ON m.movie_id = f.movie_id
  WHERE lower(f.country) = lower('USA') AND lower(f.genre) = lower('Horror')
),
result AS (
  SELECT decade_released, year, CAST(GROUPING(decade_released, year) AS INTEGER) AS grouping_id,
    CAST(count(*) AS BIGINT) AS num_movies
  FROM joined GROUP BY ROLLUP (decade_released, year) HAVING count(*) > 0
)
