WITH
school_names AS (
    SELECT CO_ENTIDADE AS code, trim(NO_ENTIDADE) AS name,
           row_number() OVER (PARTITION BY CO_ENTIDADE ORDER BY ano DESC, updated_at DESC, trim(NO_ENTIDADE) DESC) AS r
    FROM school_census
),
cands AS (
    SELECT 'escola' AS entity_type, code, name FROM school_names WHERE r = 1
    UNION ALL SELECT 'municipio', CO_MUNICIPIO, NO_MUNICIPIO FROM municipality_map
    UNION ALL SELECT DISTINCT 'diretoria', DIRETORIA, DIRETORIA FROM municipality_map
),
folded AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS f FROM cands
),
hits AS (
    SELECT * FROM folded WHERE contains(f, 'sao') OR (entity_type = 'escola' AND code = 'sao')
)
SELECT entity_type, code, name, rank FROM (
    SELECT entity_type, code, name, CAST(row_number() OVER (PARTITION BY entity_type ORDER BY f NULLS LAST, code) AS INTEGER) AS rank FROM hits
) WHERE rank <= 10
