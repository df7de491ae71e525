-- Raw state values, their normalized code, validity and rows.
SELECT t.estado, t.estado_normalizado, e.uf IS NOT NULL AS valido, t.linhas
FROM (SELECT estado, upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS estado_normalizado,
             CAST(count(*) AS BIGINT) AS linhas
      FROM transacoes_brutas GROUP BY estado) t
LEFT JOIN estados e ON e.uf = t.estado_normalizado
