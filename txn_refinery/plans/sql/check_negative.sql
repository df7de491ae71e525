-- Negative values per numeric column, graded ERROR when any.
WITH c AS (
  SELECT count(*) FILTER (WHERE valor < 0 AND NOT isnan(valor)) AS valor,
         count(*) FILTER (WHERE parcelas < 0) AS parcelas
  FROM transacoes_brutas
)
SELECT coluna, CAST(violacoes AS BIGINT) AS violacoes,
       CASE WHEN violacoes > 0 THEN 'ERROR' ELSE 'INFO' END AS severidade
FROM (UNPIVOT c ON valor, parcelas INTO NAME coluna VALUE violacoes)
