g AS (SELECT DISTINCT movie_id, genre FROM movies_genres),
result AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS num_movies
  FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre COLLATE "binary" < b.genre COLLATE "binary"
  GROUP BY 1, 2
)
