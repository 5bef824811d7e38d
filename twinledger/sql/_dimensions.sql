WITH dim_hotel AS (
    SELECT DISTINCT hotelKey, hotelCode, countryCode, hotelAttributes,
           coalesce(CASE WHEN TRY(json_valid(hotelAttributes))
                          AND TRY(json_type(hotelAttributes, '$.enterprise.brand')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                         THEN json_extract_string(hotelAttributes, '$.enterprise.brand') END, '') AS brand,
           coalesce(CASE WHEN TRY(json_valid(hotelAttributes))
                          AND TRY(json_type(hotelAttributes, '$.enterprise.market')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                         THEN json_extract_string(hotelAttributes, '$.enterprise.market') END, '') AS market,
           coalesce(CASE WHEN TRY(json_valid(hotelAttributes))
                          AND TRY(json_type(hotelAttributes, '$.enterprise.strMarket')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                         THEN json_extract_string(hotelAttributes, '$.enterprise.strMarket') END, '') AS strMarket
    FROM hotels
),
dim_channel AS (SELECT DISTINCT enterpriseChannelId, channelName FROM channels),
dim_sub_channel AS (SELECT DISTINCT enterpriseSubChannelId, subChannelName FROM sub_channels),
