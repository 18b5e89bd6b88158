result AS (
  SELECT t.title_id, t.exported_at, u.genre
  FROM title_details t,
       unnest(CASE WHEN t.genre IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.genre, ',') END) AS u(genre)
)
