-- include: _daily_sides
comparison AS (
    SELECT coalesce(l.hotelCode, r.hotelCode) AS hotelCode,
           coalesce(l.date, r.date) AS date,
           coalesce(l.channelName, r.channelName) AS channelName,
           coalesce(l.subChannelName, r.subChannelName) AS subChannelName,
           l.brand AS brand_left,
           coalesce(l.bookings, 0)::DECIMAL(18,4) AS bookings_left,
           coalesce(l.roomNights, 0)::DECIMAL(18,4) AS roomNights_left,
           coalesce(l.revenue, 0)::DECIMAL(18,4) AS revenue_left,
           r.brand AS brand_right,
           coalesce(r.bookings, 0)::DECIMAL(18,4) AS bookings_right,
           coalesce(r.roomNights, 0)::DECIMAL(18,4) AS roomNights_right,
           coalesce(r.revenue, 0)::DECIMAL(18,4) AS revenue_right,
           (coalesce(l.bookings, 0) - coalesce(r.bookings, 0))::DECIMAL(18,4) AS bookings_diff,
           (coalesce(l.roomNights, 0) - coalesce(r.roomNights, 0))::DECIMAL(18,4) AS roomNights_diff,
           (coalesce(l.revenue, 0) - coalesce(r.revenue, 0))::DECIMAL(18,4) AS revenue_diff
    FROM left_side l
    FULL OUTER JOIN right_side r
      ON l.hotelCode = r.hotelCode AND l.date = r.date
     AND l.channelName = r.channelName AND l.subChannelName = r.subChannelName
),
flagged AS (
    SELECT *,
           CAST(CASE WHEN abs(bookings_diff) < 0.01 AND abs(roomNights_diff) < 0.01 AND abs(revenue_diff) < 0.01
                     THEN 0 ELSE 1 END AS INTEGER) AS hasDiff
    FROM comparison
),
