SELECT f.date, f.hotelKey, f.enterpriseChannelId, f.enterpriseSubChannelId, f.siteCompanyGroupId, f.fundingSource,
       f.transactions, f.roomNights, f.revenue, f.consumedRevenue, f.loadedAt,
       h.hotelCode, h.countryCode, h.hotelAttributes, c.channelName, s.subChannelName
FROM hotel_facts f
JOIN (SELECT DISTINCT hotelKey, hotelCode, countryCode, hotelAttributes FROM hotels) h ON h.hotelKey = f.hotelKey
JOIN (SELECT DISTINCT enterpriseChannelId, channelName FROM channels) c ON c.enterpriseChannelId = f.enterpriseChannelId
JOIN (SELECT DISTINCT enterpriseSubChannelId, subChannelName FROM sub_channels) s ON s.enterpriseSubChannelId = f.enterpriseSubChannelId
