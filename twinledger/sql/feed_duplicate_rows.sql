SELECT site_id, publisher, report_date, hotel_id, hotel_chain, hotel_country, channel, placement, sub_placement,
       transactions, profit, custom_decimal_4, custom_integer_3, fetched_at, count(*) AS n_copies
FROM feed_rows GROUP BY ALL HAVING count(*) > 1
