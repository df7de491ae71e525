-- Rows the silver gate drops, per ingestion date and reason.
SELECT make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT),
                 CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT),
                 CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT)) AS data_ingestao,
       CASE WHEN valor IS NULL THEN 'nulo' ELSE 'negativo' END AS motivo,
       CAST(count(*) AS BIGINT) AS linhas
FROM transacoes_brutas
WHERE valor IS NULL OR (valor < 0 AND NOT isnan(valor))
GROUP BY ALL
