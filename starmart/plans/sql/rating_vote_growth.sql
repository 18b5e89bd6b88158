v AS (SELECT DISTINCT title_id, exported_at, total_votes FROM title_ratings),
result AS (
  SELECT title_id, CAST(count(*) AS BIGINT) AS exports,
    first(total_votes ORDER BY exported_at ASC) AS first_votes,
    first(total_votes ORDER BY exported_at DESC) AS last_votes,
    first(total_votes ORDER BY exported_at DESC) - first(total_votes ORDER BY exported_at ASC) AS vote_gain
  FROM v GROUP BY title_id HAVING count(*) >= 2
)
