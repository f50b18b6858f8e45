-- Every two companies that share a row, both ways, and every company with itself.
WITH credits AS {{dated_credits}}
SELECT DISTINCT a.company, b.company AS partner
FROM credits AS a JOIN credits AS b USING (dt, appid)
