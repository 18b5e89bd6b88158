sizes AS (
  SELECT m.movie_id,
    (SELECT count(*) FROM fact f WHERE f.movie_id = m.movie_id) AS fact_rows,
    greatest((SELECT count(*) FROM branch_directors b WHERE b.movie_id = m.movie_id), 1) AS n_directors,
    greatest((SELECT count(*) FROM branch_cast b WHERE b.movie_id = m.movie_id), 1) AS n_roles,
    greatest((SELECT count(*) FROM movies_genres b WHERE b.movie_id = m.movie_id), 1) AS n_genres,
    greatest((SELECT count(*) FROM branch_titles b WHERE b.movie_id = m.movie_id), 1) AS n_titles
  FROM movies m
),
result AS (
  SELECT movie_id, CAST(fact_rows AS BIGINT) AS fact_rows, CAST(n_directors AS BIGINT) AS n_directors,
    CAST(n_roles AS BIGINT) AS n_roles, CAST(n_genres AS BIGINT) AS n_genres,
    CAST(n_titles AS BIGINT) AS n_titles
  FROM sizes ORDER BY fact_rows DESC, movie_id ASC LIMIT 100
)
