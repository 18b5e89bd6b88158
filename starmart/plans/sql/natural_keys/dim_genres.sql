result AS (SELECT DISTINCT genre FROM movies_genres)
