result AS (
  SELECT CAST(timezone('UTC', exported_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
    CAST(sum(total_votes) AS BIGINT) AS votes
  FROM title_ratings GROUP BY 1
)
