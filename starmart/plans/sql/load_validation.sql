result AS (
  SELECT 'check_title_comma' AS check_name,
    CAST(count(*) FILTER (WHERE name LIKE '%,') AS BIGINT) AS violations FROM dim_movies_full
  UNION ALL SELECT 'check_title_article',
    CAST(count(*) FILTER (WHERE name ILIKE '%, The') AS BIGINT) FROM dim_movies_full
  UNION ALL SELECT 'check_genre_atomic',
    CAST(count(*) FILTER (WHERE genre LIKE '%,%') AS BIGINT) FROM (SELECT DISTINCT genre FROM movies_genres)
  UNION ALL SELECT 'check_company_brackets',
    CAST((SELECT count(*) FILTER (WHERE genre LIKE '%[%]') FROM (SELECT DISTINCT genre FROM movies_genres))
         + (SELECT count(*) FILTER (WHERE production_company LIKE '%[%]') FROM dim_movies_rows) AS BIGINT)
  UNION ALL SELECT 'check_company_parens',
    CAST(count(*) FILTER (WHERE production_company LIKE '%- (%)') AS BIGINT) FROM dim_movies_rows
)
