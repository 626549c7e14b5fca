-- Deal table after one load into an empty table: distinct extract rows.
SELECT DISTINCT * FROM deal_info
