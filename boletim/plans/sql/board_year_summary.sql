-- shared
, cnt AS (SELECT diretoria, ano, count(*) AS candidates, avg(nota_mt) AS avg_mt FROM counting GROUP BY diretoria, ano)
SELECT p.diretoria, p.ano,
       CAST(count(*) AS BIGINT) AS schools,
       CAST(count(p.count_inscritos) AS BIGINT) AS schools_with_candidates,
       CAST(coalesce(any_value(c.candidates), 0) AS BIGINT) AS candidates,
       avg(p.has_lab) AS lab_share, avg(p.has_library) AS library_share, avg(p.has_internet) AS internet_share,
       avg(p.infra_index) AS mean_infra_index,
       any_value(c.avg_mt) AS avg_mt
FROM profile p
LEFT JOIN cnt c ON c.diretoria IS NOT DISTINCT FROM p.diretoria AND c.ano = p.ano
GROUP BY p.diretoria, p.ano
