WITH parts AS (
    SELECT object_name, payload, regexp_extract(
        object_name, '^([^/]+)/raw/request=all/dt=([^/]+)/([^/]+)$', ['source', 'dt', 'file']
    ) AS part
    FROM landing_files
), numbered AS (
    SELECT *, try_cast(regexp_extract(part.file, 'page=([0-9]+)\.json', 1) AS INT) AS number,
        printf('%s/raw/request=all/dt=%s/page=%04d.json', part.source, part.dt, number) AS proper
    FROM parts
)
SELECT object_name, nullif(part.source, '') AS source, nullif(part.dt, '') AS dt,
    CASE
        WHEN coalesce(part.file, '') = '' THEN 'out_of_scope'
        WHEN part.file[1] IN ('_', '.') THEN 'hidden'
        WHEN payload = '' THEN 'empty'
        WHEN number IS NULL THEN 'no_page'
        WHEN object_name <> proper THEN 'misnamed'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict IN ('misnamed', 'ok') THEN number END AS page,
    CASE WHEN verdict IN ('misnamed', 'ok') THEN proper END AS proper_name
FROM numbered
