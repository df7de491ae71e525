-- Values the default masks leave in clear or partly shown, over silver-gated rows.
WITH m AS (
  SELECT cliente_cpf, regexp_replace(cliente_cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}', '***.***.***', 'g') AS cpf_m,
         cartao, regexp_replace(cartao, '^[0-9]{12}', '**** **** **** ') AS card_m
  FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
)
SELECT 'cliente_cpf' AS coluna, CAST(count(cliente_cpf) AS BIGINT) AS nao_nulos,
       CAST(count(*) FILTER (WHERE cpf_m = cliente_cpf) AS BIGINT) AS inalterados,
       CAST(count(*) FILTER (WHERE length(regexp_replace(cpf_m, '[^0-9]', '', 'g')) > 2) AS BIGINT) AS expostos
FROM m
UNION ALL
SELECT 'cartao', CAST(count(cartao) AS BIGINT), CAST(count(*) FILTER (WHERE card_m = cartao) AS BIGINT),
       CAST(count(*) FILTER (WHERE length(regexp_replace(card_m, '[^0-9]', '', 'g')) > 4) AS BIGINT)
FROM m
