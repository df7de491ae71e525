-- Records ingested one day or more after their UTC event date.
SELECT id_transacao, arquivo, evento_utc, data_ingestao, atraso_dias FROM (
  SELECT id_transacao, arquivo, evento_utc, data_ingestao,
         CAST(date_diff('day', CAST(evento_utc AS DATE), data_ingestao) AS INT) AS atraso_dias
  FROM (SELECT id_transacao, arquivo, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || coalesce(regexp_extract(t, '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
        - to_seconds(CASE WHEN regexp_extract(t, '[+-][0-9]{2}:[0-9]{2}$', 0) = '' THEN 0
                          ELSE (CASE WHEN regexp_extract(t, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(regexp_extract(t, '[+-]([0-9]{2}):[0-9]{2}$', 1) AS INT) * 3600
                                  + CAST(regexp_extract(t, '[+-][0-9]{2}:([0-9]{2})$', 1) AS INT) * 60) END)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        TRY_CAST(substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8) AS TIMESTAMP)
    END AS evento_utc, make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT), CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT), CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT)) AS data_ingestao
        FROM (SELECT *, regexp_replace(data_evento, '^\s+|\s+$', '', 'g') AS t FROM transacoes_brutas)))
WHERE atraso_dias >= 1
