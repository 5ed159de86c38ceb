SELECT
    CO_ENTIDADE, ano, NO_ENTIDADE, CO_MUNICIPIO AS codigo_municipio, NO_MUNICIPIO, SG_UF, DIRETORIA, NU_CEP,
    TP_DEPENDENCIA, LABORATORIO_CIENCIAS, BIBLIOTECA, INTERNET, QT_MATRICULAS, updated_at,
    CAST(CASE WHEN LABORATORIO_CIENCIAS IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_lab,
    CAST(CASE WHEN BIBLIOTECA IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_library,
    CAST(CASE WHEN INTERNET IN ('1', 'SIM', 'S', 'True', 'true') THEN 1 ELSE 0 END AS INTEGER) AS has_internet
FROM school_census
