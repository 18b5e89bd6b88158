result AS (
  SELECT 'genre' AS column_name,
    CAST(count(*) FILTER (WHERE genre LIKE '%[%]') AS BIGINT) AS violations
  FROM (SELECT DISTINCT genre FROM movies_genres)
  UNION ALL
  SELECT 'production_company', CAST(count(*) FILTER (WHERE production_company LIKE '%[%]') AS BIGINT)
  FROM dim_movies_rows
)
