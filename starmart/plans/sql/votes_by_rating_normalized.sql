joined AS (
  SELECT m.year, g.genre, r.*, CAST(m.year // 10 * 10 AS VARCHAR) || 's' AS decade_released
  FROM films m
  JOIN movies_genres g ON g.movie_id = m.movie_id
  JOIN crosswalk c ON c.movie_id = m.movie_id
  JOIN ratings_now r ON r.title_id = c.title_id
),
result AS (
  SELECT decade_released, year, genre,
    CAST(GROUPING(decade_released, year, genre) AS INTEGER) AS grouping_id,
    CAST(sum(votes_10) + sum(votes_9) + sum(votes_8) + sum(votes_7) + sum(votes_6) + sum(votes_5)
         + sum(votes_4) + sum(votes_3) + sum(votes_2) + sum(votes_1) AS BIGINT) AS total_num_votes,
    CAST(sum(votes_10) AS BIGINT) AS votes_10, CAST(sum(votes_9) AS BIGINT) AS votes_9,
    CAST(sum(votes_8) AS BIGINT) AS votes_8, CAST(sum(votes_7) AS BIGINT) AS votes_7,
    CAST(sum(votes_6) AS BIGINT) AS votes_6, CAST(sum(votes_5) AS BIGINT) AS votes_5,
    CAST(sum(votes_4) AS BIGINT) AS votes_4, CAST(sum(votes_3) AS BIGINT) AS votes_3,
    CAST(sum(votes_2) AS BIGINT) AS votes_2, CAST(sum(votes_1) AS BIGINT) AS votes_1
  FROM joined
  GROUP BY ROLLUP (decade_released, year, genre)
  HAVING count(*) > 0
)
