result AS (
  SELECT title_id, total_votes AS total_num_votes,
    * EXCLUDE (title_id, mean_vote, exported_at, total_votes)
  FROM ratings_now
)
