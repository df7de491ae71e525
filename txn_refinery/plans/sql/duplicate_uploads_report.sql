-- Keys whose non-empty body equals an earlier file's body.
SELECT caminho, copia_de FROM (
  SELECT caminho, first(caminho) OVER (PARTITION BY conteudo ORDER BY modificado_em, caminho) AS copia_de
  FROM (SELECT DISTINCT caminho, modificado_em, conteudo FROM lotes_json WHERE length(conteudo) > 0))
WHERE copia_de <> caminho
