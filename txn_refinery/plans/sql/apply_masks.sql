-- Default rules: masked CPF and card appended, clear columns dropped.
SELECT id_transacao, data_evento, valor, cliente_nome, cidade, estado, parcelas, arquivo,
       regexp_replace(cliente_cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}', '***.***.***', 'g') AS cpf_mascarado,
       regexp_replace(cartao, '^[0-9]{12}', '**** **** **** ') AS cartao_tokenizado
FROM transacoes_brutas
