result AS (SELECT movie_id, name FROM films_stripped)
