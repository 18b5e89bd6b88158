parts AS (SELECT *, string_split_regex(date_published, '[-/]') AS _p FROM title_details),
normed AS (
  SELECT * EXCLUDE (_p, _n, date_published),
    CASE WHEN _n IS NULL THEN NULL
         WHEN try_cast(_n AS HUGEINT) >= 1894 THEN _p[1] || '-' || coalesce(_p[2], '01') || '-01'
         ELSE coalesce(_p[3], '01') || '-' || coalesce(_p[2], '01') || '-' || _p[1] END AS date_published
  FROM (SELECT *, CASE WHEN regexp_matches(_p[1], '^\s*\+?[0-9]+\s*$')
                       THEN regexp_extract(_p[1], '[0-9]+', 0) END AS _n FROM parts)
),
result AS (
  SELECT t.title_id, t.title, t.original_title, t.date_published, ug.genre, uc.country, t.duration,
    t.language, t.production_company, t.description, t.votes, t.budget, t.usa_gross_income,
    t.worlwide_gross_income, t.metascore, t.reviews_from_users, t.reviews_from_critics, t.exported_at
  FROM normed t,
       unnest(CASE WHEN t.country IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.country, ',') END) AS uc(country),
       unnest(CASE WHEN t.genre IS NULL THEN [NULL::VARCHAR] ELSE string_split(t.genre, ',') END) AS ug(genre)
)
