-- include: _dimensions
done AS (SELECT 1)
SELECT f.siteCompanyGroupId, h.countryCode, strftime(f.date, '%Y-%m-%d') AS date, c.channelName, s.subChannelName,
       h.hotelCode, h.brand,
       CAST(sum(f.transactions) AS DECIMAL(18,4)) AS bookings, CAST(sum(f.roomNights) AS DECIMAL(18,4)) AS roomNights,
       CAST(sum(f.revenue) AS DECIMAL(18,4)) AS revenue, CAST(sum(f.consumedRevenue) AS DECIMAL(18,4)) AS consumedRevenue
FROM hotel_facts f
JOIN dim_hotel h ON h.hotelKey = f.hotelKey
JOIN dim_channel c ON c.enterpriseChannelId = f.enterpriseChannelId
JOIN dim_sub_channel s ON s.enterpriseSubChannelId = f.enterpriseSubChannelId
GROUP BY ALL
