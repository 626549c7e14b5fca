-- Seed of the balance mart: the 2017-12-31 snapshot in roubles.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1),
s0 AS (SELECT DISTINCT * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'),
seed AS (
  SELECT s0.on_date, s0.account_rk, s0.balance_out,
    CASE WHEN s0.balance_out IS NULL THEN NULL ELSE CAST(ROUND(s0.balance_out * COALESCE(
      (SELECT r.reduced_cource FROM r WHERE r.currency_rk = s0.currency_rk AND r.data_actual_date <= s0.on_date
         AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= s0.on_date)
       ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8) AS DECIMAL(23,8)) END AS balance_out_rub
  FROM s0)
SELECT * FROM seed
