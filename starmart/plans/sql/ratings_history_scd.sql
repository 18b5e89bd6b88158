v AS (SELECT DISTINCT title_id, exported_at, mean_vote, total_votes FROM title_ratings),
result AS (
  SELECT title_id, exported_at AS valid_from,
    lead(exported_at) OVER (PARTITION BY title_id ORDER BY exported_at) AS valid_to,
    lead(exported_at) OVER (PARTITION BY title_id ORDER BY exported_at) IS NULL AS is_current,
    mean_vote, total_votes
  FROM v
)
