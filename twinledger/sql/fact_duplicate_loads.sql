SELECT date, hotelKey, enterpriseChannelId, enterpriseSubChannelId, siteCompanyGroupId, fundingSource,
       transactions, roomNights, revenue, consumedRevenue, loadedAt, count(*) AS n_copies
FROM hotel_facts GROUP BY ALL HAVING count(*) > 1
