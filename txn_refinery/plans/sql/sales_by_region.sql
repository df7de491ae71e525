-- Rounded sales, non-NULL ids and rows per region of the normalized state.
SELECT coalesce(e.regiao, 'desconhecida') AS regiao, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(round(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END), 2) AS DOUBLE) END AS total_vendas,
       CAST(count(id_transacao) AS BIGINT) AS qtd_transacoes, CAST(count(*) AS BIGINT) AS linhas
FROM (SELECT *, upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf FROM transacoes_brutas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor)) t LEFT JOIN estados e USING (uf)
GROUP BY 1
