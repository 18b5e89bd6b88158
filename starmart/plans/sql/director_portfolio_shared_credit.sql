dim_directors_rows AS (
  SELECT d.director_id, d.first_name, d.last_name, p.gross
  FROM directors d
  LEFT JOIN director_profiles p
    ON lower(d.first_name) = lower(p.first_name) AND lower(d.last_name) = lower(p.last_name)
),
chosen AS (
  SELECT director_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
    max(gross) AS gross
  FROM (SELECT * FROM dim_directors_rows ORDER BY gross DESC NULLS LAST, director_id ASC LIMIT 6)
  GROUP BY director_id
),
pairs AS (
  SELECT DISTINCT f.movie_id, f.director_id FROM fact f
  WHERE f.director_id IN (SELECT director_id FROM chosen)
),
credited AS (SELECT movie_id, director_id FROM pairs),
rows_ AS (
  SELECT c.director_id, m.movie_id, m.name, m.rank FROM credited c
  JOIN films m ON m.movie_id = c.movie_id WHERE m.rank IS NOT NULL
),
result AS (
  SELECT ch.last_name || ', ' || ch.first_name AS full_name, ch.gross, r.name, r.rank
  FROM rows_ r JOIN chosen ch ON ch.director_id = r.director_id
  QUALIFY row_number() OVER (PARTITION BY r.director_id ORDER BY r.rank DESC, r.movie_id) <= 15
)
