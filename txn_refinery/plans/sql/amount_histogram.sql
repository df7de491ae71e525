-- Rows and sum per amount band.
SELECT CASE WHEN valor IS NULL THEN 'nulo' WHEN isnan(valor) THEN 'nan' WHEN valor < 0 THEN 'negativo'
            WHEN valor = 0 THEN 'zero' WHEN valor <= 100 THEN '0-100' WHEN valor <= 500 THEN '100-500'
            WHEN valor <= 1000 THEN '500-1000' WHEN valor <= 5000 THEN '1000-5000' ELSE 'acima_5000' END AS faixa,
       CAST(count(*) AS BIGINT) AS linhas, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END) AS DOUBLE) END AS soma
FROM transacoes_brutas GROUP BY 1
