-- Files whose record multiset repeats an earlier file's.
WITH f AS (
  SELECT arquivo, count(*) AS registros,
         list_sort(list(CAST((id_transacao, data_evento, CASE WHEN isnan(valor) THEN 'NaN' ELSE CAST(valor AS VARCHAR) END,
                               cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas) AS VARCHAR))) AS conteudo,
         CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 1) AS BIGINT) AS e,
         CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 2) AS BIGINT) AS i
  FROM transacoes_brutas GROUP BY arquivo
)
SELECT arquivo, copia_de, CAST(registros AS BIGINT) AS registros FROM (
  SELECT arquivo, registros, first(arquivo) OVER (PARTITION BY conteudo ORDER BY e, i, arquivo) AS copia_de FROM f)
WHERE copia_de <> arquivo
