result AS (SELECT movie_id, director_id, actor_id FROM fact)
