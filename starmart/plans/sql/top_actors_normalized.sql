joined AS (
  SELECT a.last_name || ', ' || a.first_name AS name
  FROM movies m
  JOIN movies_genres g ON g.movie_id = m.movie_id
  JOIN movie_roles r ON r.movie_id = m.movie_id
  JOIN actors a ON a.actor_id = r.actor_id
  WHERE lower(g.genre) = lower('Action')
),
counted AS (SELECT name, CAST(count(*) AS BIGINT) AS num_roles FROM joined GROUP BY name),
result AS (
  SELECT name, num_roles FROM counted
  QUALIFY rank() OVER (ORDER BY num_roles DESC) <= 15
)
