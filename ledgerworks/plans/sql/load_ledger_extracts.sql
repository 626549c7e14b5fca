-- Rows read and stored per ledger extract when loaded into empty tables.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1)
SELECT 'ft_posting_f' AS table_name, (SELECT COUNT(*) FROM ft_posting_f) AS rows_read, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ft_posting_f)) AS rows_written
UNION ALL SELECT 'md_account_d', (SELECT COUNT(*) FROM md_account_d), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM md_account_d))
UNION ALL SELECT 'ft_balance_f', (SELECT COUNT(*) FROM ft_balance_f), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ft_balance_f))
UNION ALL SELECT 'md_exchange_rate_d', (SELECT COUNT(*) FROM md_exchange_rate_d), (SELECT COUNT(*) FROM r)
UNION ALL SELECT 'md_ledger_account_s', (SELECT COUNT(*) FROM md_ledger_account_s), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s))
