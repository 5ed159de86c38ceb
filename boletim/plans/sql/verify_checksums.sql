WITH
files AS (
    SELECT path, length, sha256(content) AS actual_sha256, string_split(path, '/')[-1] AS base FROM landed_files
),
unique_bases AS (SELECT base FROM files GROUP BY base HAVING count(*) = 1),
pairs AS (
    SELECT m.file_name, f.path, 0 AS pref FROM file_manifest m JOIN files f ON f.path = m.file_name
    UNION ALL
    SELECT m.file_name, f.path, 1 FROM file_manifest m JOIN files f ON f.base = m.file_name
    WHERE f.base IN (SELECT base FROM unique_bases)
),
best AS (
    SELECT path, file_name FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY pref, file_name) AS r FROM pairs
    ) WHERE r = 1
)
SELECT f.path,
       CASE WHEN b.file_name IS NULL THEN 'unlisted' WHEN lower(m.sha256) = f.actual_sha256 THEN 'ok' ELSE 'mismatch' END AS status,
       m.sha256 AS listed_sha256, f.actual_sha256, f.length, m.size_bytes
FROM files f LEFT JOIN best b ON b.path = f.path LEFT JOIN file_manifest m ON m.file_name = b.file_name
UNION ALL
SELECT m.file_name, 'missing', m.sha256, NULL, NULL, m.size_bytes
FROM file_manifest m WHERE m.file_name NOT IN (SELECT file_name FROM pairs)
