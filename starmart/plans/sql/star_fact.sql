-- The star fact table in natural keys (genre text, country text, rating title id and
-- the (actor, film, occurrence) identity of a credit) for DuckDB cross-checks.
credits AS (
  SELECT actor_id, movie_id, row_number() OVER (PARTITION BY actor_id, movie_id) AS occ
  FROM movie_roles
),
branch_directors AS (
  SELECT movie_id, director_id FROM movies_directors
  WHERE director_id IN (SELECT director_id FROM directors)
),
branch_cast AS (
  SELECT movie_id, actor_id, occ FROM credits WHERE actor_id IN (SELECT actor_id FROM actors)
),
branch_titles AS (
  SELECT DISTINCT c.movie_id, c.title_id AS rating_key, trim(u.country) AS country
  FROM crosswalk c
  JOIN details_now d ON d.title_id = c.title_id
  JOIN ratings_now r ON r.title_id = c.title_id,
  unnest(CASE WHEN d.country IS NULL THEN [NULL::VARCHAR] ELSE string_split(d.country, ',') END) AS u(country)
),
fact AS (
  SELECT m.movie_id, t.country, g.genre, d.director_id, c.actor_id, c.occ, t.rating_key
  FROM movies m
  LEFT JOIN branch_directors d ON d.movie_id = m.movie_id
  LEFT JOIN branch_cast c ON c.movie_id = m.movie_id
  LEFT JOIN movies_genres g ON g.movie_id = m.movie_id
  LEFT JOIN branch_titles t ON t.movie_id = m.movie_id
),
