dim_directors_rows AS (
  SELECT d.director_id, d.first_name, d.last_name, p.gross
  FROM directors d
  LEFT JOIN director_profiles p
    ON lower(d.first_name) = lower(p.first_name) AND lower(d.last_name) = lower(p.last_name)
),
chosen AS (
  SELECT director_id, last_name || ', ' || first_name AS name, gross
  FROM dim_directors_rows ORDER BY gross DESC NULLS LAST, director_id ASC LIMIT 6
),
rows_ AS (
  SELECT c.name, c.director_id, f.movie_id, f.name AS title, f.rank
  FROM chosen c
  JOIN movies_directors md ON md.director_id = c.director_id
  JOIN films f ON f.movie_id = md.movie_id
),
result AS (
  SELECT name, title, rank FROM rows_
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY rank DESC NULLS LAST, director_id, movie_id) <= 15
)
