-- Rows at each stage: bronze, NULL and negative amounts, silver, gold groups.
SELECT 'bronze' AS etapa, CAST(count(*) AS BIGINT) AS linhas FROM transacoes_brutas
UNION ALL SELECT 'valor_nulo', CAST(count(*) AS BIGINT) FROM transacoes_brutas WHERE valor IS NULL
UNION ALL SELECT 'valor_negativo', CAST(count(*) AS BIGINT) FROM transacoes_brutas WHERE valor < 0 AND NOT isnan(valor)
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
UNION ALL SELECT 'gold', CAST(count(DISTINCT coalesce(estado, chr(0) || 'null')) AS BIGINT) FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
