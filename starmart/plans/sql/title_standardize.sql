result AS (SELECT movie_id, name, year, rank FROM films)
