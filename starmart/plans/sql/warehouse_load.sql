result AS (
  SELECT 'movies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crosswalk
  UNION ALL SELECT 'directors', CAST(count(*) AS BIGINT) FROM directors d
    LEFT JOIN director_profiles p
      ON lower(d.first_name) = lower(p.first_name) AND lower(d.last_name) = lower(p.last_name)
  UNION ALL SELECT 'actors', CAST(count(*) AS BIGINT) FROM actors
  UNION ALL SELECT 'roles', CAST(count(*) AS BIGINT) FROM movie_roles
  UNION ALL SELECT 'ratings', CAST(count(*) AS BIGINT) FROM ratings_now
  UNION ALL SELECT 'genres', CAST(count(DISTINCT genre) AS BIGINT) FROM movies_genres
  UNION ALL SELECT 'countries', CAST(count(DISTINCT trim(u.c)) AS BIGINT)
    FROM details_now d, unnest(string_split(d.country, ',')) AS u(c)
  UNION ALL SELECT 'fact_table', CAST(count(*) AS BIGINT) FROM fact
)
