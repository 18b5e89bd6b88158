parts AS (SELECT *, string_split_regex(date_published, '[-/]') AS _p FROM title_details),
normed AS (
  SELECT title_id, exported_at, date_published,
    CASE WHEN _n IS NULL THEN NULL
         WHEN try_cast(_n AS HUGEINT) >= 1894 THEN _p[1] || '-' || coalesce(_p[2], '01') || '-01'
         ELSE coalesce(_p[3], '01') || '-' || coalesce(_p[2], '01') || '-' || _p[1] END AS _t
  FROM (SELECT *, CASE WHEN regexp_matches(_p[1], '^\s*\+?[0-9]+\s*$')
                       THEN regexp_extract(_p[1], '[0-9]+', 0) END AS _n FROM parts)
),
dated AS (
  SELECT *, CASE WHEN regexp_matches(trim(_t), '^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
      try_cast(lpad(split_part(trim(_t), '-', 1), 4, '0') || '-' ||
               lpad(split_part(trim(_t), '-', 2), 2, '0') || '-' ||
               lpad(split_part(trim(_t), '-', 3), 2, '0') AS DATE) END AS _d
  FROM normed
),
result AS (
  SELECT title_id, exported_at, date_published,
    CASE WHEN NOT regexp_full_match(title_id, 'tt[0-9]+') THEN 'bad_title_id' ELSE 'bad_date' END AS reason
  FROM dated
  WHERE NOT regexp_full_match(title_id, 'tt[0-9]+') OR _d IS NULL
)
