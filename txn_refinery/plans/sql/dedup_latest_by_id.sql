-- Newest version of each id by batch epoch, index, event text and amount.
SELECT id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas, arquivo
FROM transacoes_brutas WHERE id_transacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY
  CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 1) AS BIGINT) DESC NULLS LAST,
  CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 2) AS BIGINT) DESC NULLS LAST,
  data_evento DESC NULLS LAST, valor DESC NULLS LAST, cliente_nome DESC NULLS LAST,
  cliente_cpf DESC NULLS LAST, cartao DESC NULLS LAST, cidade DESC NULLS LAST, estado DESC NULLS LAST, parcelas DESC NULLS LAST) = 1
