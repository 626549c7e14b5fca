-- Each account's latest closing sum on or before 2018-02-15.
WITH b AS (SELECT * FROM account_balance WHERE effective_date <= DATE '2018-02-15'),
l AS (SELECT account_rk, MAX(effective_date) AS d FROM b GROUP BY account_rk),
v AS (SELECT l.account_rk, l.d, (SELECT b.account_out_sum FROM b WHERE b.account_rk = l.account_rk AND b.effective_date = l.d
        ORDER BY b.account_out_sum NULLS LAST LIMIT 1) AS s FROM l)
SELECT a.account_rk, v.d AS balance_date, v.s AS account_out_sum, CAST(DATE '2018-02-15' - v.d AS INTEGER) AS days_stale
FROM account a LEFT JOIN v ON v.account_rk = a.account_rk
