WITH t AS (
    SELECT site_id, report_date,
           coalesce(regexp_full_match(trim(profit), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS readable,
           CASE WHEN regexp_full_match(trim(transactions), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(transactions) AS DECIMAL(18,4)) END AS b,
           CASE WHEN regexp_full_match(trim(profit), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(profit) AS DECIMAL(18,4)) END AS r
    FROM feed_rows
)
SELECT site_id, report_date, count(*) AS n_rows, count(*) FILTER (WHERE NOT readable) AS n_unreadable,
       CAST(coalesce(sum(b), 0) AS DECIMAL(18,4)) AS bookings, CAST(coalesce(sum(r), 0) AS DECIMAL(18,4)) AS revenue
FROM t GROUP BY site_id, report_date
