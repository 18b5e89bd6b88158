result AS (SELECT * FROM ratings_now)
