SELECT * FROM association_rules
