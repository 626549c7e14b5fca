-- Monthly rouble turnover per pair of debited and credited ledger accounts, 2018Q1.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1),
p AS (SELECT DISTINCT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'),
acc AS (SELECT DISTINCT * FROM md_account_d),
x AS (SELECT p.*,
  (SELECT TRY_CAST(SUBSTRING(a.account_number, 1, 5) AS INTEGER) FROM acc a WHERE a.account_rk = p.debet_account_rk
     AND a.data_actual_date <= p.oper_date AND p.oper_date <= a.data_actual_end_date ORDER BY a.data_actual_date DESC LIMIT 1) AS debet_ledger,
  (SELECT a.currency_rk FROM acc a WHERE a.account_rk = p.debet_account_rk
     AND a.data_actual_date <= p.oper_date AND p.oper_date <= a.data_actual_end_date ORDER BY a.data_actual_date DESC LIMIT 1) AS dcur,
  (SELECT TRY_CAST(SUBSTRING(a.account_number, 1, 5) AS INTEGER) FROM acc a WHERE a.account_rk = p.credit_account_rk
     AND a.data_actual_date <= p.oper_date AND p.oper_date <= a.data_actual_end_date ORDER BY a.data_actual_date DESC LIMIT 1) AS credit_ledger,
  (SELECT a.currency_rk FROM acc a WHERE a.account_rk = p.credit_account_rk
     AND a.data_actual_date <= p.oper_date AND p.oper_date <= a.data_actual_end_date ORDER BY a.data_actual_date DESC LIMIT 1) AS ccur
  FROM p),
y AS (SELECT x.*,
  COALESCE((SELECT r.reduced_cource FROM r WHERE r.currency_rk = x.dcur AND r.data_actual_date <= x.oper_date
     AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= x.oper_date) ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS drate,
  COALESCE((SELECT r.reduced_cource FROM r WHERE r.currency_rk = x.ccur AND r.data_actual_date <= x.oper_date
     AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= x.oper_date) ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS crate
  FROM x)
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, debet_ledger, credit_ledger, COUNT(*) AS postings,
  CAST(ROUND(SUM(COALESCE(debet_amount, 0) * drate), 8) AS DECIMAL(23,8)) AS debet_rub,
  CAST(ROUND(SUM(COALESCE(credit_amount, 0) * crate), 8) AS DECIMAL(23,8)) AS credit_rub
FROM y GROUP BY 1, 2, 3
