-- Rows of each ledger extract that break a not-null, length or key constraint.
SELECT * FROM (
SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'oper_date' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM ft_posting_f) WHERE oper_date IS NULL
UNION ALL SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'credit_account_rk' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM ft_posting_f) WHERE credit_account_rk IS NULL
UNION ALL SELECT 'ft_posting_f' AS table_name, 'not_null' AS rule, 'debet_account_rk' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM ft_posting_f) WHERE debet_account_rk IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE data_actual_date IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'data_actual_end_date' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE data_actual_end_date IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'account_rk' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE account_rk IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'account_number' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE account_number IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'char_type' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE char_type IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE currency_rk IS NULL
UNION ALL SELECT 'md_account_d' AS table_name, 'not_null' AS rule, 'currency_code' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_account_d) WHERE currency_code IS NULL
UNION ALL SELECT 'ft_balance_f' AS table_name, 'not_null' AS rule, 'on_date' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM ft_balance_f) WHERE on_date IS NULL
UNION ALL SELECT 'ft_balance_f' AS table_name, 'not_null' AS rule, 'account_rk' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM ft_balance_f) WHERE account_rk IS NULL
UNION ALL SELECT 'md_exchange_rate_d' AS table_name, 'not_null' AS rule, 'data_actual_date' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_exchange_rate_d) WHERE data_actual_date IS NULL
UNION ALL SELECT 'md_exchange_rate_d' AS table_name, 'not_null' AS rule, 'currency_rk' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_exchange_rate_d) WHERE currency_rk IS NULL
UNION ALL SELECT 'md_ledger_account_s' AS table_name, 'not_null' AS rule, 'ledger_account' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE ledger_account IS NULL
UNION ALL SELECT 'md_ledger_account_s' AS table_name, 'not_null' AS rule, 'start_date' AS column_name, COUNT(*) AS violating_rows FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE start_date IS NULL
UNION ALL SELECT 'md_account_d', 'length', 'account_number', COUNT(*) FROM (SELECT DISTINCT * FROM md_account_d) WHERE LENGTH(account_number) > 20
UNION ALL SELECT 'md_account_d', 'length', 'char_type', COUNT(*) FROM (SELECT DISTINCT * FROM md_account_d) WHERE LENGTH(char_type) > 1
UNION ALL SELECT 'md_account_d', 'length', 'currency_code', COUNT(*) FROM (SELECT DISTINCT * FROM md_account_d) WHERE LENGTH(currency_code) > 3
UNION ALL SELECT 'md_ledger_account_s', 'length', 'chapter', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(chapter) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'chapter_name', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(chapter_name) > 16
UNION ALL SELECT 'md_ledger_account_s', 'length', 'section_name', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(section_name) > 22
UNION ALL SELECT 'md_ledger_account_s', 'length', 'subsection_name', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(subsection_name) > 21
UNION ALL SELECT 'md_ledger_account_s', 'length', 'ledger1_account_name', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(ledger1_account_name) > 47
UNION ALL SELECT 'md_ledger_account_s', 'length', 'ledger_account_name', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(ledger_account_name) > 153
UNION ALL SELECT 'md_ledger_account_s', 'length', 'characteristic', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(characteristic) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'pair_account', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(pair_account) > 5
UNION ALL SELECT 'md_ledger_account_s', 'length', 'main_term', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(main_term) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'main_term_measure', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(main_term_measure) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'max_term', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(max_term) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'max_term_measure', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(max_term_measure) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'ledger_acc_full_name_transmit', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(ledger_acc_full_name_transmit) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'is_revaluation', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(is_revaluation) > 1
UNION ALL SELECT 'md_ledger_account_s', 'length', 'is_correct', COUNT(*) FROM (SELECT DISTINCT * FROM md_ledger_account_s) WHERE LENGTH(is_correct) > 1
UNION ALL SELECT 'md_account_d', 'key', NULL, COALESCE(SUM(n), 0) FROM (SELECT data_actual_date, account_rk, COUNT(*) AS n FROM (SELECT DISTINCT * FROM md_account_d) GROUP BY data_actual_date, account_rk HAVING COUNT(*) > 1)
UNION ALL SELECT 'ft_balance_f', 'key', NULL, COALESCE(SUM(n), 0) FROM (SELECT on_date, account_rk, COUNT(*) AS n FROM (SELECT DISTINCT * FROM ft_balance_f) GROUP BY on_date, account_rk HAVING COUNT(*) > 1)
UNION ALL SELECT 'md_exchange_rate_d', 'key', NULL, COALESCE(SUM(n), 0) FROM (SELECT data_actual_date, currency_rk, COUNT(*) AS n FROM (SELECT DISTINCT * FROM md_exchange_rate_d) GROUP BY data_actual_date, currency_rk HAVING COUNT(*) > 1)
UNION ALL SELECT 'md_ledger_account_s', 'key', NULL, COALESCE(SUM(n), 0) FROM (SELECT ledger_account, start_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM md_ledger_account_s) GROUP BY ledger_account, start_date HAVING COUNT(*) > 1)
) WHERE violating_rows > 0
