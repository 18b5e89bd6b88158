result AS (
  SELECT director_id, actor_id, count(*) AS num_films, min(year) AS first_year, max(year) AS last_year,
         avg(CAST(rank AS DOUBLE)) AS avg_rank
  FROM (SELECT DISTINCT movie_id, director_id FROM movies_directors)
  JOIN (SELECT DISTINCT movie_id, actor_id FROM movie_roles) USING (movie_id)
  JOIN movies USING (movie_id)
  GROUP BY director_id, actor_id HAVING count(*) >= 3
)
