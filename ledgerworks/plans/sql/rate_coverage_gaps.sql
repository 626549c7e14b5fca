-- Days of 2018Q1 on which a quoted currency has no usable rate.
WITH r0 AS (SELECT *, row_number() OVER () AS rn FROM md_exchange_rate_d),
r AS (SELECT * FROM r0 QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY rn) = 1),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY)),
cur AS (SELECT DISTINCT currency_rk FROM r),
w AS (SELECT cur.currency_rk, days.d,
        (SELECT COUNT(*) FROM r WHERE r.currency_rk = cur.currency_rk AND r.data_actual_date <= days.d
           AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= days.d)) AS n,
        (SELECT r.reduced_cource FROM r WHERE r.currency_rk = cur.currency_rk AND r.data_actual_date <= days.d
           AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= days.d)
         ORDER BY r.data_actual_date DESC LIMIT 1) AS rate
      FROM cur, days)
SELECT currency_rk, d AS on_date, CASE WHEN n = 0 THEN 'no_row' ELSE 'null_rate' END AS reason
FROM w WHERE n = 0 OR rate IS NULL
