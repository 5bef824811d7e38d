-- include: _dimensions
specs AS (SELECT spec_id, site_company_group_id, CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e
          FROM report_specs WHERE TRY_CAST(start_date AS DATE) <= TRY_CAST(end_date AS DATE))
SELECT sp.spec_id, strftime(f.date, '%Y-%m-%d') AS date, c.channelName, s.subChannelName, h.hotelCode, h.brand,
       CAST(sum(f.transactions) AS DECIMAL(18,4)) AS bookings, CAST(sum(f.roomNights) AS DECIMAL(18,4)) AS roomNights,
       CAST(sum(f.revenue) AS DECIMAL(18,4)) AS revenue, CAST(sum(f.consumedRevenue) AS DECIMAL(18,4)) AS consumedRevenue
FROM hotel_facts f
JOIN specs sp ON f.siteCompanyGroupId = sp.site_company_group_id AND f.date BETWEEN sp.s AND sp.e
JOIN dim_hotel h ON h.hotelKey = f.hotelKey
JOIN dim_channel c ON c.enterpriseChannelId = f.enterpriseChannelId
JOIN dim_sub_channel s ON s.enterpriseSubChannelId = f.enterpriseSubChannelId
WHERE h.countryCode IN ('USA', 'CAN')
GROUP BY 1, 2, 3, 4, 5, 6
