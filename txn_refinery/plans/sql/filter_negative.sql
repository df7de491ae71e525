-- Records whose amount is below zero (NaN and NULL are not).
SELECT * FROM transacoes_brutas WHERE valor < 0 AND NOT isnan(valor)
