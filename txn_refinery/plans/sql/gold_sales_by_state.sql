-- Gold per state as stored: rounded exact total and non-NULL ids.
SELECT estado,
       CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE
            WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE
            ELSE CAST(round(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END), 2) AS DOUBLE) END AS total_vendas,
       CAST(count(id_transacao) AS BIGINT) AS qtd_transacoes
FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor) GROUP BY estado
