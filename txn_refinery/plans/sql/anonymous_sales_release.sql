-- Sales per city, state and country on rows of at least five customers; smaller groups merge upwards.
WITH vendas AS (
  SELECT upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf, valor,
         nullif(lower(regexp_replace(regexp_replace(nfc_normalize(cidade), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS cidade_normalizada,
         CASE WHEN length(regexp_replace(cliente_cpf, '[^0-9]', '', 'g')) = 11 THEN regexp_replace(cliente_cpf, '[^0-9]', '', 'g') END AS cpf
  FROM transacoes_brutas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor) AND upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN (SELECT uf FROM estados)),
por_cidade AS (SELECT uf, cidade_normalizada FROM vendas GROUP BY ALL HAVING count(DISTINCT cpf) >= 5),
sem_cidade AS (SELECT * FROM vendas v WHERE NOT EXISTS (FROM por_cidade c WHERE c.uf = v.uf AND c.cidade_normalizada IS NOT DISTINCT FROM v.cidade_normalizada)),
por_estado AS (SELECT uf FROM sem_cidade GROUP BY uf HAVING count(DISTINCT cpf) >= 5),
publicadas AS (
  SELECT 'cidade' AS nivel, v.* FROM vendas v JOIN por_cidade c ON c.uf = v.uf AND c.cidade_normalizada IS NOT DISTINCT FROM v.cidade_normalizada
  UNION ALL SELECT 'estado', uf, valor, NULL, cpf FROM sem_cidade WHERE uf IN (FROM por_estado)
  UNION ALL SELECT 'pais', NULL, valor, NULL, cpf FROM sem_cidade WHERE uf NOT IN (FROM por_estado))
SELECT nivel, uf, cidade_normalizada, CAST(count(DISTINCT cpf) AS BIGINT) AS clientes, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(CAST(valor AS DECIMAL(38, 10))) AS DOUBLE) AS total_vendas
FROM publicadas GROUP BY ALL HAVING count(DISTINCT cpf) >= 5
