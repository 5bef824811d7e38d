-- include: _daily_comparison
done AS (SELECT 1)
SELECT brand_left, brand_right, count(*) AS n_rows, count(*) FILTER (WHERE hasDiff = 1) AS n_flagged
FROM flagged
WHERE brand_left IS NOT NULL AND brand_right IS NOT NULL AND brand_left <> brand_right
GROUP BY brand_left, brand_right
