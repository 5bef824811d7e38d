-- include: _json_attrs
done AS (SELECT 1)
SELECT hotelKey, hotelCode,
       coalesce(CASE WHEN valid AND brand_type NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(hotelAttributes, '$.enterprise.brand') END, '') AS brand,
       coalesce(CASE WHEN valid AND market_type NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(hotelAttributes, '$.enterprise.market') END, '') AS market,
       coalesce(CASE WHEN valid AND str_market_type NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(hotelAttributes, '$.enterprise.strMarket') END, '') AS strMarket
FROM attrs
