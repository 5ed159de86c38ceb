WITH shapes AS (
    SELECT CO_MUNICIPIO AS code,
           CASE WHEN json_valid(geometry) AND json_extract_string(geometry, '$.type') = 'Polygon'
                THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][]) END AS rings
    FROM municipality_map
),
rings AS (SELECT code, unnest(rings) AS ring FROM shapes),
edges AS (
    SELECT code, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT code, ring, unnest(range(1, len(ring))) AS i FROM rings)
),
positions AS (
    SELECT CO_ENTIDADE AS co_escola, latitude, longitude FROM school_locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE ORDER BY surveyed_at DESC) = 1
),
schools AS (
    SELECT c.CO_ENTIDADE AS co_escola, c.CO_MUNICIPIO AS codigo_municipio, p.latitude, p.longitude
    FROM (SELECT * FROM school_census
          QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE ORDER BY ano DESC, updated_at DESC) = 1) c
    JOIN positions p ON p.co_escola = c.CO_ENTIDADE
    WHERE c.CO_MUNICIPIO IN (SELECT code FROM edges)
),
held AS (
    SELECT s.co_escola, e.code
    FROM schools s JOIN edges e
      ON (e.y1 > s.latitude) <> (e.y2 > s.latitude)
     AND s.longitude < e.x1 + (e.x2 - e.x1) * (s.latitude - e.y1) / (e.y2 - e.y1)
    GROUP BY s.co_escola, e.code HAVING count(*) % 2 = 1
)
SELECT s.co_escola, s.codigo_municipio, s.latitude, s.longitude,
       coalesce((SELECT list(h.code ORDER BY h.code) FROM held h WHERE h.co_escola = s.co_escola), []) AS found_in
FROM schools s
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.co_escola = s.co_escola AND h.code = s.codigo_municipio)
