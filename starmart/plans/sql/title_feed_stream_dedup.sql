result AS (SELECT DISTINCT * FROM title_details)
