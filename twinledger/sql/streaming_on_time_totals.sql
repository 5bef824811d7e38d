WITH flagged AS (SELECT *, loadedAt < CAST(date + INTERVAL 8 DAY AS TIMESTAMP) AS on_time FROM hotel_facts)
SELECT siteCompanyGroupId, date, count(*) FILTER (WHERE on_time) AS n_facts,
       CAST(coalesce(sum(transactions) FILTER (WHERE on_time), 0) AS BIGINT) AS bookings,
       CAST(coalesce(sum(revenue) FILTER (WHERE on_time), 0) AS DECIMAL(18,4)) AS revenue,
       count(*) FILTER (WHERE NOT on_time) AS n_dropped
FROM flagged GROUP BY siteCompanyGroupId, date
