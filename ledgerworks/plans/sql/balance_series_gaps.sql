-- Missing days inside each account's balance series.
WITH d AS (SELECT DISTINCT account_rk, effective_date FROM account_balance),
n AS (SELECT account_rk, effective_date AS a, (SELECT MIN(x.effective_date) FROM d x WHERE x.account_rk = d.account_rk
        AND x.effective_date > d.effective_date) AS b FROM d)
SELECT account_rk, CAST(a + 1 AS DATE) AS gap_start, CAST(b - 1 AS DATE) AS gap_end, CAST(b - a - 1 AS INTEGER) AS missing_days
FROM n WHERE b > a + 1
