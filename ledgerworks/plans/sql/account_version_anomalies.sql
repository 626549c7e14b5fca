-- Gaps, overlaps, type changes and non-Cyrillic types in account versions.
WITH a AS (SELECT DISTINCT * FROM md_account_d),
v AS (SELECT a.*, (SELECT u.data_actual_end_date FROM a u WHERE u.account_rk = a.account_rk
                     AND u.data_actual_date < a.data_actual_date ORDER BY u.data_actual_date DESC LIMIT 1) AS pe,
                  (SELECT u.char_type FROM a u WHERE u.account_rk = a.account_rk
                     AND u.data_actual_date < a.data_actual_date ORDER BY u.data_actual_date DESC LIMIT 1) AS pt,
                  EXISTS (SELECT 1 FROM a u WHERE u.account_rk = a.account_rk AND u.data_actual_date < a.data_actual_date) AS hp
      FROM a)
SELECT account_rk, data_actual_date, 'gap' AS anomaly FROM v WHERE hp AND data_actual_date > pe + 1
UNION SELECT account_rk, data_actual_date, 'overlap' FROM v WHERE hp AND data_actual_date <= pe
UNION SELECT account_rk, data_actual_date, 'type_change' FROM v WHERE hp AND char_type IS DISTINCT FROM pt
UNION SELECT account_rk, data_actual_date, 'bad_type' FROM v WHERE char_type NOT IN ('А', 'П') OR char_type IS NULL
