-- Snapshot rows and account versions of 2017-12-31 that disagree.
WITH s AS (SELECT DISTINCT account_rk, currency_rk FROM ft_balance_f WHERE on_date = DATE '2017-12-31'),
v AS (SELECT account_rk, arg_max_null(currency_rk, data_actual_date) AS currency_rk FROM md_account_d
      WHERE data_actual_date <= DATE '2017-12-31' AND DATE '2017-12-31' <= data_actual_end_date GROUP BY account_rk)
SELECT COALESCE(s.account_rk, v.account_rk) AS account_rk,
  CASE WHEN v.account_rk IS NULL THEN 'no_account' WHEN s.account_rk IS NULL THEN 'no_snapshot' ELSE 'currency_mismatch' END AS issue,
  s.currency_rk AS snapshot_currency_rk, v.currency_rk AS account_currency_rk
FROM s FULL JOIN v ON s.account_rk = v.account_rk
WHERE v.account_rk IS NULL OR s.account_rk IS NULL OR s.currency_rk IS DISTINCT FROM v.currency_rk
