-- Deduplicated client version in force on 2019-06-30.
WITH c AS (SELECT *, row_number() OVER () AS rn FROM client),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date ORDER BY rn) = 1)
SELECT client_rk, arg_max_null(effective_from_date, effective_from_date) AS effective_from_date,
  arg_max_null(client_name, effective_from_date) AS client_name, arg_max_null(client_type_cd, effective_from_date) AS client_type_cd,
  arg_max_null(department_rk, effective_from_date) AS department_rk
FROM k WHERE effective_from_date <= DATE '2019-06-30' AND DATE '2019-06-30' <= effective_to_date GROUP BY client_rk
