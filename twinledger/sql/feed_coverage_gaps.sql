WITH sites AS (SELECT DISTINCT site_id FROM feed_rows),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT s.site_id, days.day FROM sites s, days
WHERE NOT EXISTS (SELECT 1 FROM feed_rows f WHERE f.site_id = s.site_id AND f.report_date = strftime(days.day, '%Y-%m-%d'))
