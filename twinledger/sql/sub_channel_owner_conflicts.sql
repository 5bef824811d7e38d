SELECT f.siteCompanyGroupId, f.enterpriseChannelId, f.enterpriseSubChannelId, s.enterpriseChannelId AS owner_channel_id,
       count(*) AS n_facts, CAST(sum(f.revenue) AS DECIMAL(18,4)) AS revenue
FROM hotel_facts f JOIN (SELECT DISTINCT enterpriseSubChannelId, enterpriseChannelId FROM sub_channels) s
  ON s.enterpriseSubChannelId = f.enterpriseSubChannelId
WHERE s.enterpriseChannelId <> f.enterpriseChannelId
GROUP BY 1, 2, 3, 4
