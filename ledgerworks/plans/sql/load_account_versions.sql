-- Account versions after one load into an empty table.
SELECT DISTINCT * FROM md_account_d
