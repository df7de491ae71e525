-- Per CPF: rows, rounded sales, distinct cards, first and last UTC event time.
SELECT cpf_digitos, CAST(count(*) AS BIGINT) AS linhas, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(round(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END), 2) AS DOUBLE) END AS total_vendas,
       CAST(count(DISTINCT CASE WHEN card <> '' THEN card END) AS BIGINT) AS cartoes_distintos,
       min(ev) AS primeiro_evento, max(ev) AS ultimo_evento
FROM (SELECT regexp_replace(cliente_cpf, '[^0-9]', '', 'g') AS cpf_digitos, valor,
             regexp_replace(cartao, '[ -]', '', 'g') AS card, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || coalesce(regexp_extract(t, '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
        - to_seconds(CASE WHEN regexp_extract(t, '[+-][0-9]{2}:[0-9]{2}$', 0) = '' THEN 0
                          ELSE (CASE WHEN regexp_extract(t, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(regexp_extract(t, '[+-]([0-9]{2}):[0-9]{2}$', 1) AS INT) * 3600
                                  + CAST(regexp_extract(t, '[+-][0-9]{2}:([0-9]{2})$', 1) AS INT) * 60) END)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        TRY_CAST(substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8) AS TIMESTAMP)
    END AS ev
      FROM (SELECT *, regexp_replace(data_evento, '^\s+|\s+$', '', 'g') AS t FROM transacoes_brutas WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor)))
WHERE length(cpf_digitos) = 11
GROUP BY cpf_digitos
