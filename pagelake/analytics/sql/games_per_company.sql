SELECT company, count(DISTINCT appid) AS games FROM {{split_company_names}} GROUP BY company
