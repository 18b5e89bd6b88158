parts AS (SELECT title_id, exported_at, date_published, string_split_regex(date_published, '[-/]') AS _p FROM title_details),
normed AS (
  SELECT title_id, exported_at,
    CASE WHEN _n IS NULL THEN NULL
         WHEN try_cast(_n AS HUGEINT) >= 1894 THEN _p[1] || '-' || coalesce(_p[2], '01') || '-01'
         ELSE coalesce(_p[3], '01') || '-' || coalesce(_p[2], '01') || '-' || _p[1] END AS date_published
  FROM (SELECT *, CASE WHEN regexp_matches(_p[1], '^\s*\+?[0-9]+\s*$')
                       THEN regexp_extract(_p[1], '[0-9]+', 0) END AS _n FROM parts)
),
result AS (
  SELECT title_id, exported_at, date_published,
    CASE WHEN regexp_matches(trim(date_published), '^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
      try_cast(lpad(split_part(trim(date_published), '-', 1), 4, '0') || '-' ||
               lpad(split_part(trim(date_published), '-', 2), 2, '0') || '-' ||
               lpad(split_part(trim(date_published), '-', 3), 2, '0') AS DATE)
    END AS published_on
  FROM normed
)
