-- Every bronze row, with the reason why it gives no records, if it gives none.
SELECT *,
    CASE
        -- json_valid alone lets closing commas, NaN and Infinity pass.
        WHEN NOT json_valid(payload) OR regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i)nan|inf'
        ) THEN 'invalid_json'
        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
        WHEN len(json_keys(payload)) = 0 THEN 'empty_object'
        WHEN NOT list_has_all(['OBJECT', 'NULL'], json_type(payload, '$.*')) THEN 'bad_entry'
    END AS reason
FROM bronze_pages
