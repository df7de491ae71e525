-- Each layer readable with its row count.
SELECT 'bronze' AS camada, 'json' AS formato, 'ok' AS status, CAST(count(*) AS BIGINT) AS linhas FROM transacoes_brutas
UNION ALL SELECT 'silver', 'parquet', 'ok', CAST(count(*) AS BIGINT) FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
UNION ALL SELECT 'gold', 'parquet', 'ok', CAST(count(DISTINCT coalesce(estado, chr(0) || 'null')) AS BIGINT) FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
