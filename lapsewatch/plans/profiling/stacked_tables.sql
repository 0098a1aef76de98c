SELECT 'prior_population' AS table_name, * FROM prior_population
UNION ALL BY NAME
SELECT 'train_population' AS table_name, * FROM train_population
UNION ALL BY NAME
SELECT 'members' AS table_name, * FROM members
