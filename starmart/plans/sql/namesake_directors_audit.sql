d AS (SELECT lower(first_name) AS first_name, lower(last_name) AS last_name, count(*) AS n
      FROM directors WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2),
p AS (SELECT lower(first_name) AS first_name, lower(last_name) AS last_name, count(*) AS n
      FROM director_profiles WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2),
result AS (
  SELECT coalesce(d.first_name, p.first_name) AS first_name, coalesce(d.last_name, p.last_name) AS last_name,
    CAST(coalesce(d.n, 0) AS BIGINT) AS directors, CAST(coalesce(p.n, 0) AS BIGINT) AS profiles
  FROM d FULL OUTER JOIN p ON d.first_name = p.first_name AND d.last_name = p.last_name
  WHERE coalesce(d.n, 0) >= 2 OR coalesce(p.n, 0) >= 2
)
