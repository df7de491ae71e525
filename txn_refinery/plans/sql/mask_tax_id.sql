-- Default CPF mask.
SELECT cliente_cpf, regexp_replace(cliente_cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}', '***.***.***', 'g') AS cpf_mascarado
FROM transacoes_brutas
