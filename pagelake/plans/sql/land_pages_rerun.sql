SELECT object_name, coalesce(landed.payload, earlier.payload) AS payload,
    CASE WHEN landed.payload IS NULL THEN 'kept' WHEN earlier.payload IS NULL THEN 'new'
        ELSE 'replaced' END AS origin
FROM {{land_pages}} AS landed
FULL JOIN landing_files AS earlier USING (object_name)
WHERE coalesce(landed.payload, earlier.payload) <> ''
    AND NOT regexp_matches(object_name, '(^|/)[_.][^/]*$')
