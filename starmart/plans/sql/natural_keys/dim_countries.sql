result AS (SELECT DISTINCT trim(u.c) AS country FROM details_now d, unnest(string_split(d.country, ',')) AS u(c))
