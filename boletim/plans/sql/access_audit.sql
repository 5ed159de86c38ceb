SELECT user_id, report, CAST(count(DISTINCT log_id) AS BIGINT) AS accesses, min(accessed_at) AS first_access, max(accessed_at) AS last_access
FROM report_access_log GROUP BY user_id, report
