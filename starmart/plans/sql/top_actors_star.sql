counted AS (
  SELECT a.last_name, a.first_name, CAST(count(*) AS BIGINT) AS num_roles
  FROM (SELECT f.actor_id FROM fact f WHERE f.actor_id IS NOT NULL AND lower(f.genre) = lower('Action')) f JOIN actors a ON a.actor_id = f.actor_id
  GROUP BY a.last_name, a.first_name
),
result AS (
  SELECT last_name || ', ' || first_name AS name, num_roles FROM counted
  QUALIFY rank() OVER (ORDER BY num_roles DESC) <= 15
)
