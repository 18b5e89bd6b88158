rows_exploded AS (
  SELECT d.title_id, d.production_company, d.votes
  FROM details_now d,
       unnest(CASE WHEN d.country IS NULL THEN [NULL::VARCHAR] ELSE string_split(d.country, ',') END) AS uc(c),
       unnest(CASE WHEN d.genre IS NULL THEN [NULL::VARCHAR] ELSE string_split(d.genre, ',') END) AS ug(g)
),
result AS (
  SELECT production_company, CAST(count(*) AS BIGINT) AS num_movies
  FROM rows_exploded
  WHERE title_id IN (SELECT title_id FROM ratings_now
                     WHERE mean_vote > (SELECT avg(mean_vote) FROM ratings_now))
    AND votes > (SELECT avg(votes) FROM rows_exploded)
  GROUP BY production_company
  HAVING count(*) > 10
)
