result AS (SELECT movie_id, title_id FROM crosswalk)
