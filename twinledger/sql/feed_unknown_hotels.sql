-- include: _daily_sides
done AS (SELECT 1)
SELECT hotelCode, count(*) AS n_rows, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue
FROM left_side
WHERE hotelCode NOT IN (SELECT replace(hotelCode, '-', '') FROM hotels WHERE hotelCode IS NOT NULL)
GROUP BY hotelCode
