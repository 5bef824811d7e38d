WITH v AS (
    SELECT site_id, CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS d, fetched_at
    FROM feed_rows
    WHERE strftime(try_strptime(report_date, '%Y-%m-%d'), '%Y-%m-%d') = report_date
)
SELECT site_id, d AS report_date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', d, CAST(fetched_at AS DATE)) > 3) AS n_late,
       CAST(max(date_diff('day', d, CAST(fetched_at AS DATE))) AS INTEGER) AS max_lateness
FROM v GROUP BY site_id, d
