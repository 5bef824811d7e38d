WITH feed_clean AS (
    SELECT report_date AS date,
           coalesce(replace(hotel_id, '-', ''), '') AS hotelCode,
           coalesce(hotel_chain, '') AS brand,
           coalesce(upper(placement), '') AS channelName,
           coalesce(replace(replace(upper(sub_placement), 'BRAND + PROP', 'BRAND+PROP'), 'COREBRAND', 'CORE BRAND'), '') AS subChannelName,
           CASE WHEN regexp_full_match(trim(transactions), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(transactions) AS DECIMAL(18,4)) END AS bookings,
           CASE WHEN regexp_full_match(trim(custom_integer_3), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(custom_integer_3) AS DECIMAL(18,4)) END AS roomNights,
           CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS revenue
    FROM feed_rows
    WHERE site_id = 4101
      AND report_date BETWEEN '2024-03-02' AND '2024-03-31'
      AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
      AND hotel_country IN ('US', 'CA')
      AND channel = 'Main'
      AND placement IS DISTINCT FROM 'SEO'
      AND upper(placement) IS DISTINCT FROM 'SEO'
),
left_side AS (
    SELECT date, hotelCode, brand, channelName, subChannelName,
           CAST(coalesce(sum(bookings), 0) AS DECIMAL(18,4)) AS bookings,
           CAST(coalesce(sum(roomNights), 0) AS DECIMAL(18,4)) AS roomNights,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue
    FROM feed_clean
    GROUP BY date, hotelCode, brand, channelName, subChannelName
),
dim_hotel AS (
    SELECT DISTINCT hotelKey, hotelCode, countryCode, hotelAttributes,
           coalesce(CASE WHEN TRY(json_valid(hotelAttributes))
                          AND TRY(json_type(hotelAttributes, '$.enterprise.brand')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                         THEN json_extract_string(hotelAttributes, '$.enterprise.brand') END, '') AS brand
    FROM hotels
),
dim_channel AS (SELECT DISTINCT enterpriseChannelId, channelName FROM channels),
dim_sub_channel AS (SELECT DISTINCT enterpriseSubChannelId, subChannelName FROM sub_channels),
warehouse_report AS (
    SELECT strftime(f.date, '%Y-%m-%d') AS date, c.channelName, s.subChannelName, h.hotelCode, h.brand,
           CAST(sum(f.transactions) AS DECIMAL(18,4)) AS bookings,
           CAST(sum(f.roomNights) AS DECIMAL(18,4)) AS roomNights,
           CAST(sum(f.revenue) AS DECIMAL(18,4)) AS revenue
    FROM hotel_facts f
    JOIN dim_hotel h ON h.hotelKey = f.hotelKey
    JOIN dim_channel c ON c.enterpriseChannelId = f.enterpriseChannelId
    JOIN dim_sub_channel s ON s.enterpriseSubChannelId = f.enterpriseSubChannelId
    WHERE f.date BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'
      AND f.siteCompanyGroupId = 71
      AND h.countryCode IN ('USA', 'CAN')
    GROUP BY 1, 2, 3, 4, 5
),
right_side AS (
    SELECT date, upper(channelName) AS channelName,
           replace(replace(upper(subChannelName), 'BRAND + PROP', 'BRAND+PROP'), 'COREBRAND', 'CORE BRAND') AS subChannelName,
           replace(hotelCode, '-', '') AS hotelCode, brand, bookings, roomNights, revenue
    FROM warehouse_report
),
