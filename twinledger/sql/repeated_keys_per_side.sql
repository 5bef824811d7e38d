-- include: _daily_sides
done AS (SELECT 1)
SELECT 'left' AS side, hotelCode, date, channelName, subChannelName, count(*) AS n_rows, count(DISTINCT brand) AS n_brands
FROM left_side GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'right' AS side, hotelCode, date, channelName, subChannelName, count(*) AS n_rows, count(DISTINCT brand) AS n_brands
FROM right_side GROUP BY ALL HAVING count(*) >= 2
