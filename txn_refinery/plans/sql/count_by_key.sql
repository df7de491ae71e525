-- Non-NULL ids and rows per estado over silver-gated rows.
SELECT estado, CAST(count(id_transacao) AS BIGINT) AS qtd_transacoes, CAST(count(*) AS BIGINT) AS linhas
FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor) GROUP BY ALL
