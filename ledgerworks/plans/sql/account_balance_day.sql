-- Balances of 2018-01-01 from the seed plus the day's signed turnover.
WITH p AS (SELECT DISTINCT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-01'),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, COALESCE(credit_amount, 0) AS c,
         CAST(0 AS DECIMAL(23,8)) AS d FROM p
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(0 AS DECIMAL(23,8)), COALESCE(debet_amount, 0) FROM p),
tn AS (SELECT on_date, account_rk, CAST(SUM(c) AS DECIMAL(23,8)) AS credit_amount,
              CAST(SUM(d) AS DECIMAL(23,8)) AS debet_amount FROM legs GROUP BY on_date, account_rk),
snap AS (SELECT DISTINCT account_rk, on_date, currency_rk FROM ft_balance_f WHERE currency_rk IS NOT NULL),
ver AS (SELECT DISTINCT account_rk, data_actual_date, currency_rk FROM md_account_d),
tc AS (
  SELECT tn.*,
    COALESCE(
      (SELECT s.currency_rk FROM snap s WHERE s.account_rk = tn.account_rk AND s.on_date <= tn.on_date
        ORDER BY s.on_date DESC LIMIT 1),
      (SELECT v.currency_rk FROM ver v WHERE v.account_rk = tn.account_rk AND v.data_actual_date <= tn.on_date
        ORDER BY v.data_actual_date DESC LIMIT 1)) AS currency_rk
  FROM tn),
r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1),
tr AS (
  SELECT tc.*,
    (SELECT r.reduced_cource FROM r WHERE r.currency_rk = tc.currency_rk AND r.data_actual_date <= tc.on_date
       AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= tc.on_date)
     ORDER BY r.data_actual_date DESC LIMIT 1) AS rate
  FROM tc WHERE tc.currency_rk IS NOT NULL),
t AS (
  SELECT on_date, account_rk, credit_amount,
    CAST(ROUND(credit_amount * COALESCE(rate, 1), 8) AS DECIMAL(23,8)) AS credit_amount_rub,
    debet_amount,
    CAST(ROUND(debet_amount * COALESCE(rate, 1), 8) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM tr),
s0 AS (SELECT DISTINCT * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'),
seed AS (
  SELECT s0.on_date, s0.account_rk, s0.balance_out,
    CASE WHEN s0.balance_out IS NULL THEN NULL ELSE CAST(ROUND(s0.balance_out * COALESCE(
      (SELECT r.reduced_cource FROM r WHERE r.currency_rk = s0.currency_rk AND r.data_actual_date <= s0.on_date
         AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= s0.on_date)
       ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8) AS DECIMAL(23,8)) END AS balance_out_rub
  FROM s0),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2018-01-01' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
acc AS (SELECT DISTINCT * FROM md_account_d),
av AS (
  SELECT days.d AS on_date, acc.account_rk, arg_max_null(acc.char_type, acc.data_actual_date) AS char_type,
         arg_max_null(acc.currency_rk, acc.data_actual_date) AS currency_rk,
         arg_max_null(acc.account_number, acc.data_actual_date) AS account_number
  FROM days JOIN acc ON acc.data_actual_date <= days.d AND days.d <= acc.data_actual_end_date
  GROUP BY days.d, acc.account_rk),
mv AS (
  SELECT av.on_date, av.account_rk,
    CASE WHEN av.char_type = 'А' THEN 1 ELSE -1 END
      * COALESCE(ROUND(t.debet_amount, 2) - ROUND(t.credit_amount, 2), 0) AS dm,
    CASE WHEN av.char_type = 'А' THEN 1 ELSE -1 END
      * COALESCE(ROUND(t.debet_amount_rub, 2) - ROUND(t.credit_amount_rub, 2), 0) AS dm_rub
  FROM av LEFT JOIN t ON t.on_date = av.on_date AND t.account_rk = av.account_rk),
runs AS (
  SELECT mv.*,
    COALESCE((SELECT MAX(days.d) FROM days WHERE days.d < mv.on_date AND NOT EXISTS (
       SELECT 1 FROM av WHERE av.account_rk = mv.account_rk AND av.on_date = days.d)) + 1,
       DATE '2018-01-01') AS run_start
  FROM mv),
b AS (
  SELECT x.on_date, x.account_rk,
    CAST(CASE WHEN x.run_start = DATE '2018-01-01' THEN COALESCE(ROUND(sd.balance_out, 2), 0) ELSE 0 END
      + (SELECT SUM(y.dm) FROM runs y WHERE y.account_rk = x.account_rk AND y.on_date BETWEEN x.run_start AND x.on_date)
      AS DECIMAL(23,8)) AS balance_out,
    CAST(CASE WHEN x.run_start = DATE '2018-01-01' THEN COALESCE(ROUND(sd.balance_out_rub, 2), 0) ELSE 0 END
      + (SELECT SUM(y.dm_rub) FROM runs y WHERE y.account_rk = x.account_rk AND y.on_date BETWEEN x.run_start AND x.on_date)
      AS DECIMAL(23,8)) AS balance_out_rub
  FROM runs x LEFT JOIN seed sd ON sd.account_rk = x.account_rk)
SELECT on_date, account_rk, balance_out, balance_out_rub FROM b
