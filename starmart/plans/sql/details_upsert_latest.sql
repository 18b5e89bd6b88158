result AS (SELECT * FROM details_now)
