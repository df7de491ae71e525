-- Rows, sales and share of the state's rows per instalment count.
SELECT uf, parcelas, linhas, total_vendas, linhas / sum(linhas) OVER (PARTITION BY uf) AS fracao
FROM (SELECT upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf, parcelas, CAST(count(*) AS BIGINT) AS linhas, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END) AS DOUBLE) END AS total_vendas FROM transacoes_brutas
      WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor) AND upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN (SELECT uf FROM estados) GROUP BY 1, 2)
