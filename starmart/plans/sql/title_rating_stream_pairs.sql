result AS (
  SELECT DISTINCT title_id, exported_at, title, d.votes, r.mean_vote, r.total_votes
  FROM title_details d JOIN title_ratings r USING (title_id, exported_at)
)
