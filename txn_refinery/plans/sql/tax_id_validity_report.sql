-- Rows per ingestion month and CPF class.
WITH c AS (
  SELECT strftime(make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT), CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT), CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT)), '%Y-%m') AS mes_ingestao, cliente_cpf AS raw, trim(cliente_cpf) AS t,
         regexp_replace(trim(cliente_cpf), '[.-]', '', 'g') AS d
  FROM transacoes_brutas
)
SELECT mes_ingestao, classe, CAST(count(*) AS BIGINT) AS linhas FROM (
  SELECT mes_ingestao,
    CASE WHEN raw IS NULL OR regexp_replace(raw, '^\s+|\s+$', '', 'g') = '' THEN 'ausente'
         WHEN NOT (regexp_full_match(t, '[0-9]{11}') OR regexp_full_match(t, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}')) THEN 'formato_invalido'
         WHEN regexp_full_match(d, '0{11}|1{11}|2{11}|3{11}|4{11}|5{11}|6{11}|7{11}|8{11}|9{11}') THEN 'digito_invalido'
         WHEN (CASE WHEN s1 % 11 < 2 THEN 0 ELSE 11 - s1 % 11 END) <> CAST(substr(d, 10, 1) AS INT)
           OR (CASE WHEN s2 % 11 < 2 THEN 0 ELSE 11 - s2 % 11 END) <> CAST(substr(d, 11, 1) AS INT) THEN 'digito_invalido'
         ELSE 'valido' END AS classe
  FROM (SELECT *,
          list_sum(list_transform(range(1, 10), lambda i: TRY_CAST(substr(d, i, 1) AS INT) * (11 - i))) AS s1,
          list_sum(list_transform(range(1, 11), lambda i: TRY_CAST(substr(d, i, 1) AS INT) * (12 - i))) AS s2
        FROM c))
GROUP BY 1, 2
