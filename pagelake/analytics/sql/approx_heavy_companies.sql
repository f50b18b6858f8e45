SELECT company, count(*) AS estimate
FROM (SELECT DISTINCT dt, appid, company FROM {{split_company_names}})
GROUP BY company
HAVING count(*) * 100 >= (SELECT count(*) FROM silver_games)
