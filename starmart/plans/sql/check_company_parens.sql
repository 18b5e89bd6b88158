result AS (
  SELECT CAST(count(*) FILTER (WHERE production_company LIKE '%- (%)') AS BIGINT) AS violations
  FROM dim_movies_rows
)
