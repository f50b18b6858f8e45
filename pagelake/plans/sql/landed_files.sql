-- The files that the runs leave in an empty landing folder.
SELECT source, dt,
    printf('%s/raw/request=all/dt=%s/page=%04d.json', source, dt, page) AS object_name,
    payload
FROM {{unbroken_answers}}
QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY fetched_at DESC, run_id DESC) = 1
