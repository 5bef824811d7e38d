SELECT sub_placement, placement, report_date, hotel_id, hotel_chain,
       CAST(sum(CASE WHEN regexp_full_match(trim(transactions), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(transactions) AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS transactions,
       CAST(sum(CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS profit,
       CAST(sum(CASE WHEN regexp_full_match(trim(custom_decimal_4), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(custom_decimal_4) AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS custom_decimal_4,
       CAST(sum(CASE WHEN regexp_full_match(trim(custom_integer_3), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(custom_integer_3) AS DECIMAL(18,4)) END) AS DECIMAL(18,4)) AS custom_integer_3
FROM feed_rows
WHERE site_id = 4101
  AND report_date BETWEEN '2024-03-02' AND '2024-03-31'
  AND strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
  AND hotel_country IN ('US', 'CA') AND channel = 'Main' AND placement IS DISTINCT FROM 'SEO'
GROUP BY ALL
