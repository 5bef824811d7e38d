-- include: _daily_comparison
done AS (SELECT 1)
SELECT channelName, subChannelName, count(*) AS n_rows,
       count(*) FILTER (WHERE hasDiff = 1) AS n_mismatches,
       CAST(coalesce(sum(bookings_diff), 0) AS DECIMAL(18,4)) AS bookings_diff,
       CAST(coalesce(sum(revenue_diff), 0) AS DECIMAL(18,4)) AS revenue_diff,
       CAST(coalesce(sum(abs(revenue_diff)), 0) AS DECIMAL(18,4)) AS abs_revenue_diff
FROM flagged GROUP BY channelName, subChannelName
