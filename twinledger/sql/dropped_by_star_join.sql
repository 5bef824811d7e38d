WITH reasons AS (
    SELECT siteCompanyGroupId, 'missing_hotel' AS reason, revenue FROM hotel_facts f
    WHERE NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotelKey = f.hotelKey)
    UNION ALL
    SELECT siteCompanyGroupId, 'missing_channel', revenue FROM hotel_facts f
    WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.enterpriseChannelId = f.enterpriseChannelId)
    UNION ALL
    SELECT siteCompanyGroupId, 'missing_sub_channel', revenue FROM hotel_facts f
    WHERE NOT EXISTS (SELECT 1 FROM sub_channels s WHERE s.enterpriseSubChannelId = f.enterpriseSubChannelId)
)
SELECT siteCompanyGroupId, reason, count(*) AS n_facts, CAST(sum(revenue) AS DECIMAL(18,4)) AS revenue
FROM reasons GROUP BY siteCompanyGroupId, reason
