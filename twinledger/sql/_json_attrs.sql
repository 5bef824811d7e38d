WITH dim AS (SELECT DISTINCT hotelKey, hotelCode, hotelAttributes, siteCompanyGroupId FROM hotels),
attrs AS (
    SELECT *, TRY(json_valid(hotelAttributes)) AS valid,
           TRY(json_type(hotelAttributes, '$.enterprise.brand')) AS brand_type,
           TRY(json_type(hotelAttributes, '$.enterprise.market')) AS market_type,
           TRY(json_type(hotelAttributes, '$.enterprise.strMarket')) AS str_market_type
    FROM dim
),
