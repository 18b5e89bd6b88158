result AS (
  SELECT CAST(count(*) FILTER (WHERE genre LIKE '%,%') AS BIGINT) AS violations
  FROM (SELECT DISTINCT genre FROM movies_genres)
)
