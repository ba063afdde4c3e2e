SELECT * FROM daypart_department_baskets
