-- Fail-closed CPF mask.
SELECT cliente_cpf,
       CASE WHEN cliente_cpf IS NULL THEN NULL
            WHEN length(regexp_replace(cliente_cpf, '[^0-9]', '', 'g')) = 11
              THEN '***.***.***-' || right(regexp_replace(cliente_cpf, '[^0-9]', '', 'g'), 2)
            ELSE '***.***.***-**' END AS cpf_mascarado
FROM transacoes_brutas
