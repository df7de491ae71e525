-- Files and rows per ingestion-date folder.
SELECT regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS ano, regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS mes,
       regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS dia,
       CAST(count(DISTINCT arquivo) AS BIGINT) AS arquivos, CAST(count(*) AS BIGINT) AS linhas
FROM transacoes_brutas GROUP BY 1, 2, 3
