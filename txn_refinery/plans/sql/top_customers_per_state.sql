-- The three customers with the largest sales per valid state.
SELECT uf, CAST(posicao AS INT) AS posicao, cpf_digitos, total_vendas FROM (
  SELECT uf, cpf_digitos, total_vendas,
         row_number() OVER (PARTITION BY uf ORDER BY total_vendas DESC, cpf_digitos) AS posicao
  FROM (SELECT upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf, regexp_replace(cliente_cpf, '[^0-9]', '', 'g') AS cpf_digitos, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END) AS DOUBLE) END AS total_vendas
        FROM transacoes_brutas
        WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor) AND upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN (SELECT uf FROM estados) AND length(regexp_replace(cliente_cpf, '[^0-9]', '', 'g')) = 11
        GROUP BY 1, 2))
WHERE posicao <= 3
