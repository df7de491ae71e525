-- Missing values per bronze column, graded WARNING when any.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE id_transacao IS NULL OR id_transacao = '') AS id_transacao,
    count(*) FILTER (WHERE data_evento IS NULL OR data_evento = '') AS data_evento,
    count(*) FILTER (WHERE valor IS NULL) AS valor,
    count(*) FILTER (WHERE cliente_nome IS NULL OR cliente_nome = '') AS cliente_nome,
    count(*) FILTER (WHERE cliente_cpf IS NULL OR cliente_cpf = '') AS cliente_cpf,
    count(*) FILTER (WHERE cartao IS NULL OR cartao = '') AS cartao,
    count(*) FILTER (WHERE cidade IS NULL OR cidade = '') AS cidade,
    count(*) FILTER (WHERE estado IS NULL OR estado = '') AS estado
  FROM transacoes_brutas
)
SELECT coluna, CAST(violacoes AS BIGINT) AS violacoes,
       CASE WHEN violacoes > 0 THEN 'WARNING' ELSE 'INFO' END AS severidade
FROM (UNPIVOT c ON id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado
      INTO NAME coluna VALUE violacoes)
