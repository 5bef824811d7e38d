-- include: _daily_comparison
per_hotel AS (
    SELECT hotelCode, CAST(coalesce(sum(abs(revenue_diff)), 0) AS DECIMAL(18,4)) AS abs_revenue_diff,
           count(*) FILTER (WHERE hasDiff = 1) AS n_mismatches
    FROM flagged GROUP BY hotelCode
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY abs_revenue_diff DESC, hotelCode COLLATE C ASC) AS INTEGER) AS rank,
           hotelCode, abs_revenue_diff, n_mismatches
    FROM per_hotel
)
SELECT * FROM ranked WHERE rank <= 20
