-- include: _json_attrs
states AS (
    SELECT siteCompanyGroupId, hotelKey,
           CASE WHEN hotelAttributes IS NULL THEN 'null_text'
                WHEN NOT coalesce(valid, false) THEN 'invalid'
                WHEN brand_type IS NULL THEN 'absent'
                WHEN brand_type = 'NULL' THEN 'json_null'
                WHEN brand_type IN ('OBJECT', 'ARRAY') THEN 'not_scalar'
                WHEN brand_type = 'VARCHAR' AND json_extract_string(hotelAttributes, '$.enterprise.brand')
                     <> trim(json_extract_string(hotelAttributes, '$.enterprise.brand'), E' \t\n\r') THEN 'padded'
                ELSE 'scalar' END AS state
    FROM attrs
)
SELECT siteCompanyGroupId, state, count(DISTINCT hotelKey) AS n_hotels FROM states GROUP BY ALL
