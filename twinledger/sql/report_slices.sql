WITH s AS (SELECT spec_id, CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e FROM report_specs
           WHERE TRY_CAST(start_date AS DATE) <= TRY_CAST(end_date AS DATE)),
k AS (SELECT spec_id, s, e, unnest(range(0, CAST(floor(date_diff('day', s, e) / 7) AS BIGINT) + 1)) AS k FROM s)
SELECT spec_id, CAST(k AS INTEGER) AS slice_index, CAST(s + INTERVAL (7 * k) DAY AS DATE) AS slice_start,
       CAST(least(s + INTERVAL (7 * k + 6) DAY, e) AS DATE) AS slice_end
FROM k
