-- Silver with the UTC purchase date added.
SELECT id_transacao, data_evento, valor, cliente_nome, cidade, estado, parcelas,
       regexp_replace(cliente_cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}', '***.***.***', 'g') AS cpf_mascarado,
       regexp_replace(cartao, '^[0-9]{12}', '**** **** **** ') AS cartao_tokenizado, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS data_processamento, CAST(CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || coalesce(regexp_extract(t, '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
        - to_seconds(CASE WHEN regexp_extract(t, '[+-][0-9]{2}:[0-9]{2}$', 0) = '' THEN 0
                          ELSE (CASE WHEN regexp_extract(t, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(regexp_extract(t, '[+-]([0-9]{2}):[0-9]{2}$', 1) AS INT) * 3600
                                  + CAST(regexp_extract(t, '[+-][0-9]{2}:([0-9]{2})$', 1) AS INT) * 60) END)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        TRY_CAST(substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8) AS TIMESTAMP)
    END AS DATE) AS dia_evento
FROM (SELECT *, regexp_replace(data_evento, '^\s+|\s+$', '', 'g') AS t FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor))
