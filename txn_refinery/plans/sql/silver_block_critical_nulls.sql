-- Silver that also blocks rows with a missing id or state.
SELECT id_transacao, data_evento, valor, cliente_nome, cidade, estado, parcelas,
       regexp_replace(cliente_cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}', '***.***.***', 'g') AS cpf_mascarado,
       regexp_replace(cartao, '^[0-9]{12}', '**** **** **** ') AS cartao_tokenizado, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS data_processamento
FROM transacoes_brutas
WHERE (valor >= 0 OR isnan(valor)) AND id_transacao IS NOT NULL AND id_transacao <> '' AND estado IS NOT NULL AND estado <> ''
