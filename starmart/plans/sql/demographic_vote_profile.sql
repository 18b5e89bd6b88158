rows_ AS (
  SELECT DISTINCT m.movie_id, g.genre, c.title_id
  FROM films m JOIN movies_genres g ON g.movie_id = m.movie_id
  JOIN crosswalk c ON c.movie_id = m.movie_id
  WHERE c.title_id IS NOT NULL
),
rated AS (SELECT r.genre, t.* FROM rows_ r JOIN ratings_now t ON t.title_id = r.title_id),
long_ AS (
  SELECT genre, segment, avg_v, votes FROM rated,
  LATERAL (VALUES
    ('allgenders_0age', allgenders_0age_avg_vote, allgenders_0age_votes),
    ('allgenders_18age', allgenders_18age_avg_vote, allgenders_18age_votes),
    ('allgenders_30age', allgenders_30age_avg_vote, allgenders_30age_votes),
    ('allgenders_45age', allgenders_45age_avg_vote, allgenders_45age_votes),
    ('males_allages', males_allages_avg_vote, males_allages_votes),
    ('males_0age', males_0age_avg_vote, males_0age_votes),
    ('males_18age', males_18age_avg_vote, males_18age_votes),
    ('males_30age', males_30age_avg_vote, males_30age_votes),
    ('males_45age', males_45age_avg_vote, males_45age_votes),
    ('females_allages', females_allages_avg_vote, females_allages_votes),
    ('females_0age', females_0age_avg_vote, females_0age_votes),
    ('females_18age', females_18age_avg_vote, females_18age_votes),
    ('females_30age', females_30age_avg_vote, females_30age_votes),
    ('females_45age', females_45age_avg_vote, females_45age_votes),
    ('top1000_voters', top1000_voters_rating, top1000_voters_votes),
    ('us_voters', us_voters_rating, us_voters_votes),
    ('non_us_voters', non_us_voters_rating, non_us_voters_votes)
  ) AS s(segment, avg_v, votes)
),
result AS (
  SELECT genre, segment, CAST(sum(votes) AS BIGINT) AS votes,
    sum(CAST(avg_v AS DOUBLE) * votes) FILTER (WHERE avg_v IS NOT NULL AND votes IS NOT NULL)
      / nullif(sum(votes) FILTER (WHERE avg_v IS NOT NULL AND votes IS NOT NULL), 0) AS avg_vote
  FROM long_ GROUP BY genre, segment
)
