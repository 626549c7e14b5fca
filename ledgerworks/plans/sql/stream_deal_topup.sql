-- Deal table after the whole extract has streamed in: every distinct deal row once.
SELECT DISTINCT * FROM deal_info
