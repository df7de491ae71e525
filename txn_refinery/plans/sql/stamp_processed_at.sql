-- Every bronze row with the run time.
SELECT *, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS data_processamento FROM transacoes_brutas
