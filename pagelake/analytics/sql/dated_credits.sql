SELECT DISTINCT dt, appid, role, company FROM {{split_company_names silver_games=dated_games}}
