result AS (SELECT actor_id, movie_id FROM movie_roles)
