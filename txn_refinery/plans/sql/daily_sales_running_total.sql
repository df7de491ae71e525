-- Daily sales per valid state by ingestion date with a running total, both exact.
SELECT uf, data_ingestao, CAST(dia AS DOUBLE) AS total_dia,
       CAST(sum(dia) OVER (PARTITION BY uf ORDER BY data_ingestao ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total_acumulado
FROM (SELECT upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf,
             make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT), CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT),
                       CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT)) AS data_ingestao,
             sum(CAST(valor AS DECIMAL(38, 10))) AS dia
      FROM transacoes_brutas
      WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor)
        AND upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN (SELECT uf FROM estados)
      GROUP BY 1, 2)
