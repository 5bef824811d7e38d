SELECT 'placement' AS column_name, placement AS raw_value,
       coalesce(replace(replace(upper(placement), 'BRAND + PROP', 'BRAND+PROP'), 'COREBRAND', 'CORE BRAND'), '') AS canonical,
       count(*) AS n_rows
FROM feed_rows GROUP BY placement
UNION ALL
SELECT 'sub_placement', sub_placement,
       coalesce(replace(replace(upper(sub_placement), 'BRAND + PROP', 'BRAND+PROP'), 'COREBRAND', 'CORE BRAND'), ''),
       count(*)
FROM feed_rows GROUP BY sub_placement
