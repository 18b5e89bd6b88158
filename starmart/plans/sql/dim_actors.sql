result AS (SELECT actor_id, first_name, last_name, gender FROM actors)
