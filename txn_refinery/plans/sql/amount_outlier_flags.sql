-- Purchases above the customer's median plus ten times max(MAD, 1).
WITH v AS (
  SELECT id_transacao, regexp_replace(cliente_cpf, '[^0-9]', '', 'g') AS cpf_digitos, valor FROM transacoes_brutas
  WHERE valor >= 0 AND NOT isnan(valor) AND NOT isinf(valor) AND id_transacao IS NOT NULL AND length(regexp_replace(cliente_cpf, '[^0-9]', '', 'g')) = 11
), m AS (
  SELECT cpf_digitos, median(valor) AS mediana FROM v GROUP BY 1 HAVING count(*) >= 5
), d AS (
  SELECT cpf_digitos, mediana, median(abs(valor - mediana)) AS desvio FROM v JOIN m USING (cpf_digitos) GROUP BY 1, 2
)
SELECT id_transacao, cpf_digitos, valor, mediana, desvio FROM v JOIN d USING (cpf_digitos)
WHERE valor > mediana + 10 * greatest(desvio, 1.0)
