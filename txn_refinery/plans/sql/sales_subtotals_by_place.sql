-- Sales, ids and distinct customers per city, state, region and country.
SELECT CASE grouping(regiao, uf, cidade_normalizada) WHEN 0 THEN 'cidade' WHEN 1 THEN 'estado' WHEN 3 THEN 'regiao' ELSE 'pais' END AS nivel,
       regiao, uf, cidade_normalizada, CAST(sum(CAST(valor AS DECIMAL(38, 10))) AS DOUBLE) AS total_vendas,
       CAST(count(id_transacao) AS BIGINT) AS qtd_transacoes, CAST(count(DISTINCT CASE WHEN length(cpf) = 11 THEN cpf END) AS BIGINT) AS clientes
FROM (SELECT v.*, coalesce(e.regiao, 'desconhecida') AS regiao FROM (
        SELECT id_transacao, valor, upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf, regexp_replace(cliente_cpf, '[^0-9]', '', 'g') AS cpf,
               nullif(lower(regexp_replace(regexp_replace(nfc_normalize(cidade), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS cidade_normalizada
        FROM transacoes_brutas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor)) v LEFT JOIN estados e ON e.uf = v.uf)
GROUP BY ROLLUP (regiao, uf, cidade_normalizada)
