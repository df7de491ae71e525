-- Silver by ingestion date after recomputing two dates at a later run time.
SELECT id_transacao, data_evento, valor, cliente_nome, cidade, estado, parcelas,
       regexp_replace(cliente_cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}', '***.***.***', 'g') AS cpf_mascarado,
       regexp_replace(cartao, '^[0-9]{12}', '**** **** **** ') AS cartao_tokenizado,
       CASE WHEN regexp_extract(arquivo, 'ano=([0-9]{4})/mes=([0-9]{2})/dia=([0-9]{2})/', 0) IN
                 ('ano=2024/mes=03/dia=05/', 'ano=2024/mes=07/dia=19/')
            THEN TIMESTAMPTZ '2025-01-15 00:00:00+00' ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS data_processamento,
       regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS ano, regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS mes,
       regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS dia
FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
