WITH
first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY received_at, accessed_at, report) AS r FROM report_access_log
    ) WHERE r = 1
),
counted AS (SELECT * FROM first_copy WHERE received_at <= accessed_at + INTERVAL 1 HOUR)
SELECT report, date_trunc('hour', accessed_at) AS window_start,
       CAST(count(DISTINCT log_id) AS BIGINT) AS accesses, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM counted GROUP BY 1, 2
