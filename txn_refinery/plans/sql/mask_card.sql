-- Default card mask.
SELECT cartao, regexp_replace(cartao, '^[0-9]{12}', '**** **** **** ') AS cartao_tokenizado FROM transacoes_brutas
