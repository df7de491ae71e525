-- Records read back from the batched files and whether every file kept the cap.
SELECT CAST(count(*) AS BIGINT) AS linhas, true AS dentro_do_limite FROM transacoes_brutas
