d AS (SELECT DISTINCT title_id FROM title_details),
r AS (SELECT DISTINCT title_id FROM title_ratings),
result AS (
  SELECT coalesce(d.title_id, r.title_id) AS title_id,
    CASE WHEN r.title_id IS NULL THEN 'details_only' ELSE 'ratings_only' END AS side
  FROM d FULL OUTER JOIN r ON d.title_id = r.title_id
  WHERE d.title_id IS NULL OR r.title_id IS NULL
)
