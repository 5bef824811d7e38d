SELECT siteCompanyGroupId, date, count(*) AS n_facts,
       count(*) FILTER (WHERE date_diff('day', date, CAST(loadedAt AS DATE)) > 3) AS n_late,
       CAST(max(date_diff('day', date, CAST(loadedAt AS DATE))) AS INTEGER) AS max_lateness,
       CAST(coalesce(sum(revenue) FILTER (WHERE date_diff('day', date, CAST(loadedAt AS DATE)) > 3), 0) AS DECIMAL(18,4)) AS late_revenue
FROM hotel_facts GROUP BY siteCompanyGroupId, date
