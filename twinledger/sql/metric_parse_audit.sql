WITH cells AS (
    SELECT report_date, 'transactions' AS column_name, transactions AS v FROM feed_rows
    UNION ALL SELECT report_date, 'profit', profit FROM feed_rows
    UNION ALL SELECT report_date, 'custom_decimal_4', custom_decimal_4 FROM feed_rows
    UNION ALL SELECT report_date, 'custom_integer_3', custom_integer_3 FROM feed_rows
)
SELECT report_date, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(trim(v), '[+-]?[0-9]+(\.[0-9]+)?')) AS n_unparseable
FROM cells GROUP BY report_date, column_name
