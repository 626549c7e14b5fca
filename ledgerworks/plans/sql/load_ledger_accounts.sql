-- Chart of ledger accounts after one load into an empty table.
SELECT ledger_account, start_date, end_date, chapter, characteristic, ledger_account_name
FROM (SELECT DISTINCT * FROM md_ledger_account_s)
