-- Rows per ingestion month and card class.
WITH c AS (
  SELECT strftime(make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT), CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT), CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT)), '%Y-%m') AS mes_ingestao, cartao AS raw, regexp_replace(cartao, '[ -]', '', 'g') AS d
  FROM transacoes_brutas
)
SELECT mes_ingestao, classe, CAST(count(*) AS BIGINT) AS linhas FROM (
  SELECT mes_ingestao,
    CASE WHEN raw IS NULL OR regexp_replace(raw, '^\s+|\s+$', '', 'g') = '' THEN 'ausente'
         WHEN NOT regexp_full_match(d, '[0-9]{12,19}') THEN 'formato_invalido'
         WHEN list_sum(list_transform(range(1, length(d) + 1), lambda i:
                CASE WHEN i % 2 = 0 THEN (CASE WHEN 2 * CAST(substr(d, length(d) + 1 - i, 1) AS INT) > 9
                                               THEN 2 * CAST(substr(d, length(d) + 1 - i, 1) AS INT) - 9
                                               ELSE 2 * CAST(substr(d, length(d) + 1 - i, 1) AS INT) END)
                     ELSE CAST(substr(d, length(d) + 1 - i, 1) AS INT) END)) % 10 <> 0 THEN 'luhn_invalido'
         ELSE 'valido' END AS classe
  FROM c)
GROUP BY 1, 2
