result AS (
  SELECT f.movie_id, f.name, f.year, f.rank, d.title AS other_name, d.duration, d.language,
    rtrim(CASE WHEN strpos(c1, '- (') > 0 THEN substr(c1, 1, strpos(c1, '- (') - 1) ELSE c1 END)
      AS production_company,
    d.description, d.votes, d.budget, d.usa_gross_income,
    d.worlwide_gross_income AS worldwide_gross_income, d.metascore, d.reviews_from_users,
    d.reviews_from_critics
  FROM films f
  JOIN crosswalk c ON c.movie_id = f.movie_id
  LEFT JOIN (SELECT *, CASE WHEN strpos(production_company, ' [') > 0
                            THEN substr(production_company, 1, strpos(production_company, ' [') - 1)
                            ELSE production_company END AS c1
             FROM details_now) d ON d.title_id = c.title_id
)
