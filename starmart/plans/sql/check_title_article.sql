result AS (
  SELECT CAST(count(*) FILTER (WHERE f.name ILIKE '%, The') AS BIGINT) AS violations
  FROM films f JOIN crosswalk c ON c.movie_id = f.movie_id
)
