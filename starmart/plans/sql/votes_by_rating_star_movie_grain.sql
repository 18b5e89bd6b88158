joined AS (
  SELECT m.year, f.genre, r.*, CAST(m.year // 10 * 10 AS VARCHAR) || 's' AS decade_released
  FROM (SELECT DISTINCT movie_id, genre, rating_key FROM fact WHERE genre IS NOT NULL AND rating_key IS NOT NULL) f
  JOIN films m ON m.movie_id = f.movie_id
  JOIN ratings_now r ON r.title_id = f.rating_key
),
result AS (
  SELECT decade_released, year, genre,
    CAST(GROUPING(decade_released, year, genre) AS INTEGER) AS grouping_id,
    CAST(sum(total_votes) AS BIGINT) AS total_votes,
    CAST(sum(votes_10) AS BIGINT) AS votes_10, CAST(sum(votes_9) AS BIGINT) AS votes_9,
    CAST(sum(votes_8) AS BIGINT) AS votes_8, CAST(sum(votes_7) AS BIGINT) AS votes_7,
    CAST(sum(votes_6) AS BIGINT) AS votes_6, CAST(sum(votes_5) AS BIGINT) AS votes_5,
    CAST(sum(votes_4) AS BIGINT) AS votes_4, CAST(sum(votes_3) AS BIGINT) AS votes_3,
    CAST(sum(votes_2) AS BIGINT) AS votes_2, CAST(sum(votes_1) AS BIGINT) AS votes_1
  FROM joined
  GROUP BY ROLLUP (decade_released, year, genre)
  HAVING count(*) > 0
)
