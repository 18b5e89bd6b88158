result AS (
  SELECT t.title_id, t.exported_at, u.country
  FROM title_details t,
       unnest(CASE WHEN t.country IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.country, ',') END) AS u(country)
)
