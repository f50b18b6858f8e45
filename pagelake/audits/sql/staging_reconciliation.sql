WITH pages AS (
    SELECT dt, count(*) AS pages, count(reason) AS lost_pages FROM {{page_faults}} GROUP BY dt
)
SELECT dt, pages, lost_pages, count(position) AS records,
    count(position) - count(appid) AS records_without_id,
    count(DISTINCT appid) + least(records_without_id, 1) AS staged_rows,
    records - staged_rows AS dropped_records
FROM pages LEFT JOIN {{typed_records}} USING (dt)
GROUP BY dt, pages, lost_pages
