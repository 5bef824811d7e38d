SELECT siteCompanyGroupId, date, hotelKey, enterpriseChannelId, enterpriseSubChannelId, count(*) AS n_rows,
       CAST(sum(transactions) AS BIGINT) AS transactions, CAST(sum(roomNights) AS BIGINT) AS roomNights,
       CAST(sum(revenue) AS DECIMAL(18,4)) AS revenue
FROM hotel_facts GROUP BY ALL
