-- Fail-closed card mask.
SELECT cartao,
       CASE WHEN cartao IS NULL THEN NULL
            WHEN length(regexp_replace(cartao, '[^0-9]', '', 'g')) BETWEEN 12 AND 19
              THEN '**** **** **** ' || right(regexp_replace(cartao, '[^0-9]', '', 'g'), 4)
            ELSE '**** **** **** ****' END AS cartao_tokenizado
FROM transacoes_brutas
