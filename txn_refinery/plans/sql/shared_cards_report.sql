-- Cards seen with two or more distinct CPFs.
SELECT card AS cartao_digitos, CAST(count(DISTINCT cpf) AS BIGINT) AS clientes, CAST(count(*) AS BIGINT) AS linhas
FROM (SELECT regexp_replace(cartao, '[ -]', '', 'g') AS card, regexp_replace(cliente_cpf, '[^0-9]', '', 'g') AS cpf
      FROM transacoes_brutas)
WHERE regexp_full_match(card, '[0-9]{12,19}') AND length(cpf) = 11
GROUP BY card HAVING count(DISTINCT cpf) >= 2
