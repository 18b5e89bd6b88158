result AS (
  SELECT title_id, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT exported_at) AS BIGINT) AS export_count,
    CAST(count(*) - count(DISTINCT exported_at) AS BIGINT) AS repeated_rows,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
  FROM title_details GROUP BY title_id HAVING count(*) >= 2
)
