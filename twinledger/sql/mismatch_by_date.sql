-- include: _daily_comparison
done AS (SELECT 1)
SELECT date, count(*) AS n_rows,
       count(*) FILTER (WHERE hasDiff = 1) AS n_mismatches,
       count(*) FILTER (WHERE brand_right IS NULL) AS n_left_only,
       count(*) FILTER (WHERE brand_left IS NULL) AS n_right_only,
       CAST(coalesce(sum(revenue_diff), 0) AS DECIMAL(18,4)) AS revenue_diff
FROM flagged GROUP BY date
