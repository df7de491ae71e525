-- Rounded sales, rows and distinct cards per normalized city name.
SELECT cidade_normalizada, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(round(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END), 2) AS DOUBLE) END AS total_vendas, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(DISTINCT CASE WHEN card <> '' THEN card END) AS BIGINT) AS cartoes_distintos
FROM (SELECT nullif(lower(regexp_replace(regexp_replace(nfc_normalize(cidade), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS cidade_normalizada,
             valor, regexp_replace(cartao, '[ -]', '', 'g') AS card
      FROM transacoes_brutas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor))
GROUP BY 1
