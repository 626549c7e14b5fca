-- Client table after dedup: the first stored row of each version.
WITH c AS (SELECT *, row_number() OVER () AS rn FROM client),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date ORDER BY rn) = 1)
SELECT client_rk, effective_from_date, effective_to_date, client_name, client_type_cd, inn, department_rk FROM k
