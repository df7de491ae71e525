-- Records the silver gate keeps: amount >= 0, NaN included, NULL dropped.
SELECT * FROM transacoes_brutas WHERE valor >= 0 OR isnan(valor)
