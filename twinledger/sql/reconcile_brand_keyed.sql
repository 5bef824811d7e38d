-- include: _daily_sides
right_regrouped AS (
    SELECT date, hotelCode, brand, channelName, subChannelName,
           coalesce(sum(bookings), 0) AS bookings, coalesce(sum(roomNights), 0) AS roomNights, coalesce(sum(revenue), 0) AS revenue
    FROM right_side GROUP BY ALL
),
c AS (
    SELECT coalesce(l.hotelCode, r.hotelCode) AS hotelCode, coalesce(l.date, r.date) AS date,
           coalesce(l.channelName, r.channelName) AS channelName, coalesce(l.subChannelName, r.subChannelName) AS subChannelName,
           coalesce(l.brand, r.brand) AS brand,
           coalesce(l.bookings, 0)::DECIMAL(18,4) AS bookings_left,
           coalesce(l.roomNights, 0)::DECIMAL(18,4) AS roomNights_left, coalesce(l.revenue, 0)::DECIMAL(18,4) AS revenue_left,
           coalesce(r.bookings, 0)::DECIMAL(18,4) AS bookings_right,
           coalesce(r.roomNights, 0)::DECIMAL(18,4) AS roomNights_right, coalesce(r.revenue, 0)::DECIMAL(18,4) AS revenue_right
    FROM left_side l FULL OUTER JOIN right_regrouped r
      ON l.hotelCode = r.hotelCode AND l.date = r.date AND l.channelName = r.channelName
     AND l.subChannelName = r.subChannelName AND l.brand = r.brand
)
SELECT *, (bookings_left - bookings_right)::DECIMAL(18,4) AS bookings_diff,
       (roomNights_left - roomNights_right)::DECIMAL(18,4) AS roomNights_diff,
       (revenue_left - revenue_right)::DECIMAL(18,4) AS revenue_diff,
       CAST(CASE WHEN abs(bookings_left - bookings_right) < 0.01 AND abs(roomNights_left - roomNights_right) < 0.01
                  AND abs(revenue_left - revenue_right) < 0.01 THEN 0 ELSE 1 END AS INTEGER) AS hasDiff
FROM c
