-- Bronze read back from the landed folder; the fallback is not used.
SELECT id_transacao, data_evento, valor, cliente_nome, cliente_cpf, cartao, cidade, estado, parcelas FROM transacoes_brutas
