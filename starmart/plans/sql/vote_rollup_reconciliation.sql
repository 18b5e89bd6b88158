n_joined AS (
  SELECT m.year, g.genre, r.*, CAST(m.year // 10 * 10 AS VARCHAR) || 's' AS decade_released
  FROM films m
  JOIN movies_genres g ON g.movie_id = m.movie_id
  JOIN crosswalk c ON c.movie_id = m.movie_id
  JOIN ratings_now r ON r.title_id = c.title_id
),
n_result AS (
  SELECT decade_released, year, genre,
    CAST(GROUPING(decade_released, year, genre) AS INTEGER) AS grouping_id,
    CAST(sum(votes_10) + sum(votes_9) + sum(votes_8) + sum(votes_7) + sum(votes_6) + sum(votes_5)
         + sum(votes_4) + sum(votes_3) + sum(votes_2) + sum(votes_1) AS BIGINT) AS total_num_votes,
    CAST(sum(votes_10) AS BIGINT) AS votes_10, CAST(sum(votes_9) AS BIGINT) AS votes_9,
    CAST(sum(votes_8) AS BIGINT) AS votes_8, CAST(sum(votes_7) AS BIGINT) AS votes_7,
    CAST(sum(votes_6) AS BIGINT) AS votes_6, CAST(sum(votes_5) AS BIGINT) AS votes_5,
    CAST(sum(votes_4) AS BIGINT) AS votes_4, CAST(sum(votes_3) AS BIGINT) AS votes_3,
    CAST(sum(votes_2) AS BIGINT) AS votes_2, CAST(sum(votes_1) AS BIGINT) AS votes_1
  FROM n_joined
  GROUP BY ROLLUP (decade_released, year, genre)
  HAVING count(*) > 0
),
s_joined AS (
  SELECT m.year, f.genre, r.*, CAST(m.year // 10 * 10 AS VARCHAR) || 's' AS decade_released
  FROM (SELECT DISTINCT movie_id, genre, rating_key FROM fact WHERE genre IS NOT NULL AND rating_key IS NOT NULL) f
  JOIN films m ON m.movie_id = f.movie_id
  JOIN ratings_now r ON r.title_id = f.rating_key
),
s_result AS (
  SELECT decade_released, year, genre,
    CAST(GROUPING(decade_released, year, genre) AS INTEGER) AS grouping_id,
    CAST(sum(total_votes) AS BIGINT) AS total_votes,
    CAST(sum(votes_10) AS BIGINT) AS votes_10, CAST(sum(votes_9) AS BIGINT) AS votes_9,
    CAST(sum(votes_8) AS BIGINT) AS votes_8, CAST(sum(votes_7) AS BIGINT) AS votes_7,
    CAST(sum(votes_6) AS BIGINT) AS votes_6, CAST(sum(votes_5) AS BIGINT) AS votes_5,
    CAST(sum(votes_4) AS BIGINT) AS votes_4, CAST(sum(votes_3) AS BIGINT) AS votes_3,
    CAST(sum(votes_2) AS BIGINT) AS votes_2, CAST(sum(votes_1) AS BIGINT) AS votes_1
  FROM s_joined
  GROUP BY ROLLUP (decade_released, year, genre)
  HAVING count(*) > 0
),
result AS (
  SELECT coalesce(a.decade_released, b.decade_released) AS decade_released,
    coalesce(a.year, b.year) AS year, coalesce(a.genre, b.genre) AS genre,
    coalesce(a.grouping_id, b.grouping_id) AS grouping_id,
    a.total_num_votes AS normalized_total, b.total_votes AS star_total
  FROM n_result a FULL OUTER JOIN s_result b
    ON a.decade_released IS NOT DISTINCT FROM b.decade_released AND a.year IS NOT DISTINCT FROM b.year
   AND a.genre IS NOT DISTINCT FROM b.genre AND a.grouping_id = b.grouping_id
  WHERE a.grouping_id IS NULL OR b.grouping_id IS NULL
     OR a.total_num_votes IS DISTINCT FROM b.total_votes
)
