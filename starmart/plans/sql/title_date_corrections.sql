date_texts AS (
  SELECT t, string_split_regex(t, '[-/]') AS _p
  FROM (SELECT date_published AS t FROM details_now UNION SELECT date_published FROM title_date_exports)
  WHERE t IS NOT NULL
),
date_norms AS (
  SELECT t, trim(CASE WHEN try_cast(_n AS HUGEINT) >= 1894 THEN _p[1] || '-' || coalesce(_p[2], '01') || '-01'
                      ELSE coalesce(_p[3], '01') || '-' || coalesce(_p[2], '01') || '-' || _p[1] END) AS norm
  FROM (SELECT *, regexp_extract(_p[1], '[0-9]+', 0) AS _n FROM date_texts WHERE regexp_matches(_p[1], '^\s*\+?[0-9]+\s*$'))
),
date_days AS (
  SELECT t, try_cast(lpad(split_part(norm, '-', 1), 4, '0') || '-' || lpad(split_part(norm, '-', 2), 2, '0') || '-' ||
                     lpad(split_part(norm, '-', 3), 2, '0') AS DATE) AS published_on
  FROM date_norms WHERE regexp_matches(norm, '^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$')
),
corrections AS (
  SELECT d.title_id, e.date_published
  FROM details_now d JOIN title_date_exports e ON e.title_id = d.title_id AND e.exported_at >= d.exported_at
  JOIN date_days ON t = e.date_published AND published_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.title_id ORDER BY e.exported_at DESC) = 1
),
result AS (
  SELECT title_id, date_published, published_on, corrected
  FROM (SELECT d.title_id, coalesce(c.date_published, d.date_published) AS date_published,
               c.title_id IS NOT NULL AND c.date_published IS DISTINCT FROM d.date_published AS corrected
        FROM details_now d LEFT JOIN corrections c USING (title_id))
  LEFT JOIN date_days ON t = date_published
)
