-- shared
, latest AS (SELECT max(ano) AS ano FROM school_census),
muni AS (
    SELECT CO_MUNICIPIO FROM school_census WHERE ano = (SELECT ano FROM latest)
    GROUP BY CO_MUNICIPIO ORDER BY count(DISTINCT CO_ENTIDADE) DESC, CO_MUNICIPIO LIMIT 1
)
SELECT co_escola, nome, codigo_municipio, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao, infra_index, socio_index, count_inscritos
FROM profile WHERE ano = (SELECT ano FROM latest) AND codigo_municipio = (SELECT CO_MUNICIPIO FROM muni)
