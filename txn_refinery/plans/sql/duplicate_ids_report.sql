-- Ids on two or more rows, with copies, files and distinct versions.
SELECT id_transacao, CAST(count(*) AS BIGINT) AS copias, CAST(count(DISTINCT arquivo) AS BIGINT) AS arquivos,
       CAST(count(DISTINCT (id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas)) AS BIGINT) AS versoes
FROM transacoes_brutas WHERE id_transacao IS NOT NULL GROUP BY id_transacao HAVING count(*) >= 2
