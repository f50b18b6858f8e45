WITH files AS (
    SELECT source, dt, page, modified_at
    FROM {{landing_name_check}} JOIN landing_files USING (object_name)
    WHERE page IS NOT NULL
), marked AS (
    SELECT *,
        count(*) OVER (PARTITION BY source, dt, page) > 1 AS is_doubled,
        EXISTS (
            FROM files AS o
            WHERE o.source = f.source AND o.dt = f.dt AND o.page < f.page
                AND o.modified_at > f.modified_at
        ) AS is_stale
    FROM files AS f
), folders AS (
    SELECT source, dt, count(*) AS files, max(page) AS max_page, list(DISTINCT page) AS pages,
        count(DISTINCT page) FILTER (is_doubled) AS doubled_pages,
        count(*) FILTER (is_stale) AS stale_files
    FROM marked GROUP BY ALL
)
SELECT source, dt, files, max_page, max_page - len(pages) + 1 AS missing_pages,
    [n FOR n IN range(len(pages)) IF NOT list_contains(pages, n)][1]::INT AS first_missing_page,
    doubled_pages, stale_files
FROM folders
