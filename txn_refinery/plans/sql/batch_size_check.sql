-- Batch files whose record count is not 50.
SELECT arquivo, CAST(count(*) AS BIGINT) AS registros FROM transacoes_brutas GROUP BY arquivo HAVING count(*) <> 50
