-- Records whose cliente_nome is NULL or exactly ''.
SELECT * FROM transacoes_brutas WHERE cliente_nome IS NULL OR cliente_nome = ''
