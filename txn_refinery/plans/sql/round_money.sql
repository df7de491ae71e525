-- Amounts rounded half away from zero on their shortest decimal text.
SELECT valor,
       CASE WHEN valor IS NULL OR isnan(valor) OR isinf(valor) THEN valor
            ELSE CAST(round(CAST(CAST(valor AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS valor_arredondado
FROM transacoes_brutas
