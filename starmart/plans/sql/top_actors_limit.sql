counted AS (
  SELECT a.last_name, a.first_name, CAST(count(*) AS BIGINT) AS num_roles
  FROM fact f JOIN actors a ON a.actor_id = f.actor_id
  WHERE lower(f.genre) = lower('Action')
  GROUP BY a.last_name, a.first_name
),
result AS (
  SELECT last_name || ', ' || first_name AS name, num_roles FROM counted
  ORDER BY num_roles DESC, last_name ASC NULLS FIRST, first_name ASC NULLS FIRST
  LIMIT 15
)
