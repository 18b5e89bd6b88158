result AS (
  SELECT title_id, exported_at, production_company,
    rtrim(CASE WHEN strpos(c1, '- (') > 0 THEN substr(c1, 1, strpos(c1, '- (') - 1) ELSE c1 END)
      AS production_company_clean
  FROM (SELECT *, CASE WHEN strpos(production_company, ' [') > 0
                       THEN substr(production_company, 1, strpos(production_company, ' [') - 1)
                       ELSE production_company END AS c1
        FROM title_details)
)
