-- Missing checks on nine fields and negative checks on the numbers, with the row count.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE id_transacao IS NULL OR id_transacao = '') AS id_transacao,
    count(*) FILTER (WHERE data_evento IS NULL OR data_evento = '') AS data_evento,
    count(*) FILTER (WHERE valor IS NULL) AS valor,
    count(*) FILTER (WHERE cliente_nome IS NULL OR cliente_nome = '') AS cliente_nome,
    count(*) FILTER (WHERE cliente_cpf IS NULL OR cliente_cpf = '') AS cliente_cpf,
    count(*) FILTER (WHERE cartao IS NULL OR cartao = '') AS cartao,
    count(*) FILTER (WHERE cidade IS NULL OR cidade = '') AS cidade,
    count(*) FILTER (WHERE estado IS NULL OR estado = '') AS estado,
    count(*) FILTER (WHERE parcelas IS NULL) AS parcelas,
    count(*) FILTER (WHERE valor < 0 AND NOT isnan(valor)) AS valor_neg,
    count(*) FILTER (WHERE parcelas < 0) AS parcelas_neg,
    count(*) AS linhas
  FROM transacoes_brutas
), m AS (
  SELECT coluna, 'ausente' AS verificacao, violacoes, linhas
  FROM (UNPIVOT c ON id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas
        INTO NAME coluna VALUE violacoes)
), n AS (
  SELECT 'valor' AS coluna, 'negativo' AS verificacao, valor_neg AS violacoes, linhas FROM c
  UNION ALL SELECT 'parcelas', 'negativo', parcelas_neg, linhas FROM c
)
SELECT coluna, verificacao, CAST(violacoes AS BIGINT) AS violacoes,
       CASE WHEN violacoes = 0 THEN 'INFO' WHEN verificacao = 'ausente' THEN 'WARNING' ELSE 'ERROR' END AS severidade,
       CAST(linhas AS BIGINT) AS linhas
FROM (SELECT * FROM m UNION ALL SELECT * FROM n)
