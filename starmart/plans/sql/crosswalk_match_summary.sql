per_film AS (
  SELECT m.movie_id, count(DISTINCT c.title_id) AS n
  FROM movies m LEFT JOIN crosswalk c ON c.movie_id = m.movie_id GROUP BY m.movie_id
),
per_title AS (
  SELECT title_id, count(DISTINCT movie_id) AS k FROM crosswalk WHERE title_id IS NOT NULL GROUP BY title_id
),
result AS (
  SELECT CAST(count(*) AS BIGINT) AS films,
    CAST(count(*) FILTER (WHERE n >= 1) AS BIGINT) AS matched_films,
    CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS unmatched_films,
    CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_matched_films,
    CAST((SELECT count(*) FROM per_title) AS BIGINT) AS titles_linked,
    CAST((SELECT count(*) FILTER (WHERE k >= 2) FROM per_title) AS BIGINT) AS titles_shared
  FROM per_film
)
