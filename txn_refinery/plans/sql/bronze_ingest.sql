-- The landed folder read back: nine fields and the folder date text.
SELECT id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas,
       regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS ano, regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS mes,
       regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS dia
FROM transacoes_brutas
