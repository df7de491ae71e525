-- Per ingestion date: rows, rows without event time, rows a day late, largest lag in seconds.
SELECT data_ingestao, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(*) FILTER (WHERE evento_utc IS NULL) AS BIGINT) AS sem_evento,
       CAST(count(*) FILTER (WHERE lag_us >= 86400000000) AS BIGINT) AS atrasados,
       CAST(trunc(max(lag_us) / 1000000) AS BIGINT) AS atraso_max_segundos
FROM (
  SELECT make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT), CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT), CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT)) AS data_ingestao, evento_utc,
         CAST(regexp_extract(arquivo, 'lote_([0-9]+)_([0-9]+)\.json$', 1) AS BIGINT) * 1000000 - epoch_us(evento_utc) AS lag_us
  FROM (SELECT *, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN
        TRY_CAST(substr(t, 1, 10) || ' ' || substr(t, 12, 8) || coalesce(regexp_extract(t, '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
        - to_seconds(CASE WHEN regexp_extract(t, '[+-][0-9]{2}:[0-9]{2}$', 0) = '' THEN 0
                          ELSE (CASE WHEN regexp_extract(t, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(regexp_extract(t, '[+-]([0-9]{2}):[0-9]{2}$', 1) AS INT) * 3600
                                  + CAST(regexp_extract(t, '[+-][0-9]{2}:([0-9]{2})$', 1) AS INT) * 60) END)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
        TRY_CAST(substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) || ' ' || substr(t, 12, 8) AS TIMESTAMP)
    END AS evento_utc
        FROM (SELECT *, regexp_replace(data_evento, '^\s+|\s+$', '', 'g') AS t FROM transacoes_brutas)))
GROUP BY data_ingestao
