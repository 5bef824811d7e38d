WITH checks AS (
    SELECT spec_id,
           CASE WHEN EXISTS (SELECT 1 FROM unnest(filters) u(f) WHERE f.operation IS NULL OR f.operation NOT IN ('in', '=', '!=')) THEN 'unsupported_operation'
                WHEN EXISTS (SELECT 1 FROM unnest(filters) u(f) WHERE f.or_group IS NULL OR f.or_group <> 'AND') THEN 'unsupported_or_group'
                WHEN strftime(try_strptime(start_date, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM start_date
                  OR strftime(try_strptime(end_date, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM end_date THEN 'bad_date'
                WHEN start_date > end_date THEN 'empty_range' END AS reason
    FROM report_specs
)
SELECT spec_id, reason IS NULL AS accepted, reason FROM checks
