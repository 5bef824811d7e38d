WITH raw AS (
    SELECT hotel_id AS raw, 1 AS f, 0 AS h FROM feed_rows WHERE hotel_id IS NOT NULL
    UNION ALL
    SELECT hotelCode, 0, 1 FROM hotels
)
SELECT replace(raw, '-', '') AS hotelCode,
       list_sort(list_distinct(list(raw))) AS variants,
       CAST(sum(f) AS BIGINT) AS n_feed_rows, CAST(sum(h) AS BIGINT) AS n_hotel_rows
FROM raw GROUP BY 1 HAVING count(DISTINCT raw) >= 2
