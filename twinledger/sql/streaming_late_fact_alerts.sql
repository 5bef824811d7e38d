SELECT date, hotelKey, siteCompanyGroupId, enterpriseChannelId, loadedAt, revenue,
       CAST(date_diff('day', date, CAST(loadedAt AS DATE)) AS INTEGER) AS lateness
FROM hotel_facts WHERE date_diff('day', date, CAST(loadedAt AS DATE)) > 3
