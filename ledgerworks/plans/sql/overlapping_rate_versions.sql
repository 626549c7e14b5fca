-- Pairs of rate versions of one currency whose ranges overlap.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1)
SELECT a.currency_rk, a.data_actual_date AS first_start, a.data_actual_end_date AS first_end, a.reduced_cource AS first_rate,
  b.data_actual_date AS second_start, b.data_actual_end_date AS second_end, b.reduced_cource AS second_rate
FROM r a JOIN r b ON a.currency_rk = b.currency_rk AND a.data_actual_date < b.data_actual_date
  AND (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= b.data_actual_date)
