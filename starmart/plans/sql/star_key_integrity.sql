per AS (
  SELECT 'movie_id' AS key_column, count(*) FILTER (WHERE movie_id IS NULL) AS n FROM fact
  UNION ALL SELECT 'country_id', count(*) FILTER (WHERE country IS NULL) FROM fact
  UNION ALL SELECT 'genre_id', count(*) FILTER (WHERE genre IS NULL) FROM fact
  UNION ALL SELECT 'director_id', count(*) FILTER (WHERE director_id IS NULL) FROM fact
  UNION ALL SELECT 'actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM fact
  UNION ALL SELECT 'role_id', count(*) FILTER (WHERE occ IS NULL) FROM fact
  UNION ALL SELECT 'rating_id', count(*) FILTER (WHERE rating_key IS NULL) FROM fact
),
result AS (SELECT key_column, CAST(n AS BIGINT) AS null_keys, CAST(0 AS BIGINT) AS dangling_keys FROM per)
