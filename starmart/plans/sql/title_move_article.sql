cut_only AS (
  SELECT movie_id,
    CASE WHEN name ILIKE '%, The' THEN
      CASE WHEN strpos(name, ' ') = 0 THEN '' ELSE rtrim(regexp_extract(name, '(?s)^(.*) [^ ]*$', 1)) END
    ELSE name END AS name
  FROM movies
),
result AS (
  SELECT movie_id,
    CASE WHEN name LIKE '%,' THEN 'The ' || substr(name, 1, length(name) - 1) ELSE name END AS name
  FROM cut_only
)
