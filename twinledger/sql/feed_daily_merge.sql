WITH c AS (
    SELECT site_id, hotel_country, channel, coalesce(report_date, '') AS date,
           coalesce(replace(hotel_id, '-', ''), '') AS hotelCode, coalesce(hotel_chain, '') AS brand,
           coalesce(upper(placement), '') AS channelName,
           coalesce(replace(replace(upper(sub_placement), 'BRAND + PROP', 'BRAND+PROP'), 'COREBRAND', 'CORE BRAND'), '') AS subChannelName,
           CASE WHEN regexp_full_match(trim(transactions), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(transactions) AS DECIMAL(18,4)) END AS bookings,
           CASE WHEN regexp_full_match(trim(custom_integer_3), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(custom_integer_3) AS DECIMAL(18,4)) END AS roomNights,
           CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS revenue
    FROM feed_rows
)
SELECT site_id, hotel_country, channel, date, hotelCode, brand, channelName, subChannelName,
       CAST(coalesce(sum(bookings), 0) AS DECIMAL(18,4)) AS bookings,
       CAST(coalesce(sum(roomNights), 0) AS DECIMAL(18,4)) AS roomNights,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue
FROM c GROUP BY ALL
