result AS (
  SELECT d.director_id, d.first_name, d.last_name, p.rate, p.gross
  FROM directors d
  LEFT JOIN director_profiles p
    ON lower(d.first_name) = lower(p.first_name) AND lower(d.last_name) = lower(p.last_name)
)
