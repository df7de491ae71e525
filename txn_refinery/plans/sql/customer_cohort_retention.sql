-- Customers of each first month who buy again in later months.
WITH ultimas AS (SELECT id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas, arquivo
FROM transacoes_brutas WHERE id_transacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY
  CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 1) AS BIGINT) DESC NULLS LAST,
  CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 2) AS BIGINT) DESC NULLS LAST,
  data_evento DESC NULLS LAST, valor DESC NULLS LAST, cliente_nome DESC NULLS LAST,
  cliente_cpf DESC NULLS LAST, cartao DESC NULLS LAST, cidade DESC NULLS LAST, estado DESC NULLS LAST, parcelas DESC NULLS LAST) = 1),
compras AS (
  SELECT *, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || coalesce(regexp_extract(t, '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
        - to_seconds(CASE WHEN regexp_extract(t, '[+-][0-9]{2}:[0-9]{2}$', 0) = '' THEN 0
                          ELSE (CASE WHEN regexp_extract(t, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(regexp_extract(t, '[+-]([0-9]{2}):[0-9]{2}$', 1) AS INT) * 3600
                                  + CAST(regexp_extract(t, '[+-][0-9]{2}:([0-9]{2})$', 1) AS INT) * 60) END)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        TRY_CAST(substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8) AS TIMESTAMP)
    END AS evento
  FROM (SELECT *, regexp_replace(data_evento, '^\s+|\s+$', '', 'g') AS t FROM ultimas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor))),
clientes AS (
  SELECT regexp_replace(cliente_cpf, '[^0-9]', '', 'g') AS cpf, date_trunc('month', evento) AS mes, valor FROM compras
  WHERE evento IS NOT NULL AND length(regexp_replace(cliente_cpf, '[^0-9]', '', 'g')) = 11),
primeiros AS (SELECT cpf, min(mes) AS primeiro FROM clientes GROUP BY cpf)
SELECT strftime(primeiro, '%Y-%m') AS coorte, CAST(date_diff('month', primeiro, mes) AS INTEGER) AS meses_depois, any_value(n) AS clientes,
       CAST(count(DISTINCT cpf) AS BIGINT) AS ativos, count(DISTINCT cpf) / any_value(n) AS retencao, CAST(sum(CAST(valor AS DECIMAL(38, 10))) AS DOUBLE) AS total_vendas
FROM clientes JOIN primeiros USING (cpf) JOIN (SELECT primeiro, CAST(count(*) AS BIGINT) AS n FROM primeiros GROUP BY primeiro) USING (primeiro)
GROUP BY primeiro, mes
