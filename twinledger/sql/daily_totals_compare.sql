-- include: _daily_sides
lt AS (SELECT date, sum(bookings) AS b, sum(revenue) AS r FROM left_side GROUP BY date),
rt AS (SELECT date, sum(bookings) AS b, sum(revenue) AS r FROM right_side GROUP BY date)
SELECT coalesce(lt.date, rt.date) AS date,
       CAST(coalesce(lt.b, 0) AS DECIMAL(18,4)) AS bookings_left,
       CAST(coalesce(rt.b, 0) AS DECIMAL(18,4)) AS bookings_right,
       CAST(coalesce(lt.r, 0) AS DECIMAL(18,4)) AS revenue_left,
       CAST(coalesce(rt.r, 0) AS DECIMAL(18,4)) AS revenue_right,
       CAST(coalesce(lt.r, 0) - coalesce(rt.r, 0) AS DECIMAL(18,4)) AS revenue_diff
FROM lt FULL OUTER JOIN rt ON lt.date = rt.date
