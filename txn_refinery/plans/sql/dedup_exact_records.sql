-- One row per distinct record, ignoring the file.
SELECT DISTINCT id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas
FROM transacoes_brutas
