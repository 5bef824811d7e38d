-- include: _daily_comparison
sided AS (
    SELECT CASE WHEN brand_right IS NULL THEN 'left_only' WHEN brand_left IS NULL THEN 'right_only' END AS side,
           channelName, subChannelName,
           CASE WHEN brand_right IS NULL THEN revenue_left ELSE revenue_right END AS revenue
    FROM flagged
)
SELECT side, channelName, subChannelName, count(*) AS n_rows, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue
FROM sided WHERE side IS NOT NULL GROUP BY side, channelName, subChannelName
