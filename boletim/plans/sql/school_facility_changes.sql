-- shared
, pairs AS (
    SELECT c.co_escola, c.ano, f.facility, f.before, f.after
    FROM schools c JOIN schools p ON p.co_escola = c.co_escola AND p.ano = c.ano - 1,
    LATERAL (VALUES ('lab', p.has_lab, c.has_lab), ('library', p.has_library, c.has_library),
                    ('internet', p.has_internet, c.has_internet)) AS f(facility, before, after)
)
SELECT co_escola, ano, facility, CAST(before AS INTEGER) AS before, CAST(after AS INTEGER) AS after,
       CASE WHEN after = 1 THEN 'gained' ELSE 'lost' END AS change
FROM pairs WHERE before <> after
