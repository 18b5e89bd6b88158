-- Shared definitions for DuckDB cross-checks over the source tables:
-- current titles and ratings, cleaned films, publication years and the crosswalk.
details_now AS (
  SELECT * FROM title_details
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY exported_at DESC) = 1
),
ratings_now AS (
  SELECT * FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY exported_at DESC) = 1
),
films_stripped AS (
  SELECT movie_id, year, rank,
    CASE WHEN name LIKE '%(%)' THEN
      CASE WHEN strpos(name, ' ') = 0 THEN '' ELSE rtrim(regexp_extract(name, '(?s)^(.*) [^ ]*$', 1)) END
    ELSE name END AS name
  FROM movies
),
films_cut AS (
  SELECT movie_id, year, rank,
    CASE WHEN name ILIKE '%, The' THEN
      CASE WHEN strpos(name, ' ') = 0 THEN '' ELSE rtrim(regexp_extract(name, '(?s)^(.*) [^ ]*$', 1)) END
    ELSE name END AS name
  FROM films_stripped
),
films AS (
  SELECT movie_id,
    CASE WHEN name LIKE '%,' THEN 'The ' || substr(name, 1, length(name) - 1) ELSE name END AS name,
    year, rank
  FROM films_cut
),
details_parts AS (
  SELECT *, string_split_regex(date_published, '[-/]') AS _p FROM details_now
),
details_dated AS (
  SELECT * EXCLUDE (_p, _n),
    CASE WHEN _n IS NULL THEN NULL
         WHEN try_cast(_n AS HUGEINT) >= 1894 THEN _p[1] || '-' || coalesce(_p[2], '01') || '-01'
         ELSE coalesce(_p[3], '01') || '-' || coalesce(_p[2], '01') || '-' || _p[1] END AS date_norm
  FROM (SELECT *, CASE WHEN regexp_matches(_p[1], '^\s*\+?[0-9]+\s*$')
                       THEN regexp_extract(_p[1], '[0-9]+', 0) END AS _n
        FROM details_parts)
),
details_pub AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(date_norm), '^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$') THEN
      try_cast(lpad(split_part(trim(date_norm), '-', 1), 4, '0') || '-' ||
               lpad(split_part(trim(date_norm), '-', 2), 2, '0') || '-' ||
               lpad(split_part(trim(date_norm), '-', 3), 2, '0') AS DATE)
    END AS published_on
  FROM details_dated
),
crosswalk AS (
  SELECT f.movie_id, t.title_id
  FROM films f
  LEFT JOIN (SELECT title_id, lower(original_title) AS k, year(published_on) AS y FROM details_pub) t
    ON lower(f.name) = t.k AND f.year = t.y
),
film_countries AS (
  SELECT DISTINCT c.movie_id, trim(u.country) AS country
  FROM crosswalk c JOIN details_now d ON d.title_id = c.title_id,
       unnest(string_split(d.country, ',')) AS u(country)
),
dim_movies_rows AS (
  SELECT f.movie_id, f.rank,
    rtrim(CASE WHEN strpos(c1, '- (') > 0 THEN substr(c1, 1, strpos(c1, '- (') - 1) ELSE c1 END)
      AS production_company
  FROM films f
  JOIN crosswalk c ON c.movie_id = f.movie_id
  LEFT JOIN (SELECT *, CASE WHEN strpos(production_company, ' [') > 0
                            THEN substr(production_company, 1, strpos(production_company, ' [') - 1)
                            ELSE production_company END AS c1
             FROM details_now) d ON d.title_id = c.title_id
),
dim_movies_full AS (
  SELECT f.movie_id, f.name FROM films f JOIN crosswalk c ON c.movie_id = f.movie_id
),
