-- Each valid state's sales per ingestion month against the calendar month before.
WITH m AS (
  SELECT upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS uf, date_trunc('month', make_date(CAST(regexp_extract(arquivo, 'ano=([0-9]{4})/', 1) AS INT), CAST(regexp_extract(arquivo, 'mes=([0-9]{2})/', 1) AS INT), CAST(regexp_extract(arquivo, 'dia=([0-9]{2})/', 1) AS INT))) AS mo, CASE WHEN bool_or(isnan(valor)) OR (bool_or(valor = 'inf'::DOUBLE) AND bool_or(valor = '-inf'::DOUBLE)) THEN 'NaN'::DOUBLE WHEN bool_or(valor = 'inf'::DOUBLE) THEN 'inf'::DOUBLE WHEN bool_or(valor = '-inf'::DOUBLE) THEN '-inf'::DOUBLE ELSE CAST(sum(CASE WHEN NOT isnan(valor) AND NOT isinf(valor) THEN CAST(valor AS DECIMAL(38, 10)) END) AS DOUBLE) END AS total_vendas FROM transacoes_brutas
  WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor) AND upper(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN (SELECT uf FROM estados) GROUP BY 1, 2
)
SELECT a.uf, strftime(a.mo, '%Y-%m') AS mes, a.total_vendas, b.total_vendas AS total_mes_anterior,
       CASE WHEN b.total_vendas <> 0 THEN (a.total_vendas - b.total_vendas) / b.total_vendas END AS variacao
FROM m a LEFT JOIN m b ON a.uf = b.uf AND b.mo = a.mo - INTERVAL 1 MONTH
