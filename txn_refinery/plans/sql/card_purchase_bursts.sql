-- Series of two or more purchases on a card with at most ten minutes from one to the next.
WITH ultimas AS (SELECT id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas, arquivo
FROM transacoes_brutas WHERE id_transacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY
  CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 1) AS BIGINT) DESC NULLS LAST,
  CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 2) AS BIGINT) DESC NULLS LAST,
  data_evento DESC NULLS LAST, valor DESC NULLS LAST, cliente_nome DESC NULLS LAST,
  cliente_cpf DESC NULLS LAST, cartao DESC NULLS LAST, cidade DESC NULLS LAST, estado DESC NULLS LAST, parcelas DESC NULLS LAST) = 1),
compras AS (
  SELECT * FROM (SELECT id_transacao, valor, upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf, CASE WHEN regexp_full_match(regexp_replace(cartao, '[ -]', '', 'g'), '[0-9]{12,19}') THEN regexp_replace(cartao, '[ -]', '', 'g') END AS cartao_digitos, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || coalesce(regexp_extract(t, '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
        - to_seconds(CASE WHEN regexp_extract(t, '[+-][0-9]{2}:[0-9]{2}$', 0) = '' THEN 0
                          ELSE (CASE WHEN regexp_extract(t, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(regexp_extract(t, '[+-]([0-9]{2}):[0-9]{2}$', 1) AS INT) * 3600
                                  + CAST(regexp_extract(t, '[+-][0-9]{2}:([0-9]{2})$', 1) AS INT) * 60) END)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        TRY_CAST(substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8) AS TIMESTAMP)
    END AS evento
    FROM (SELECT *, regexp_replace(data_evento, '^\s+|\s+$', '', 'g') AS t FROM ultimas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor)))
  WHERE cartao_digitos IS NOT NULL AND evento IS NOT NULL),
series AS (
  SELECT *, sum(novo) OVER (PARTITION BY cartao_digitos ORDER BY evento, id_transacao) AS serie
  FROM (SELECT *, CASE WHEN evento - lag(evento) OVER (PARTITION BY cartao_digitos ORDER BY evento, id_transacao) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS novo FROM compras))
SELECT cartao_digitos, min(evento) AS inicio, max(evento) AS fim, CAST(count(*) AS BIGINT) AS compras,
       CAST(sum(CAST(valor AS DECIMAL(38, 10))) AS DOUBLE) AS total, CAST(count(DISTINCT uf) AS BIGINT) AS estados
FROM series GROUP BY cartao_digitos, serie HAVING count(*) >= 2
