-- The key of every row of the five input tables.
SELECT 'train_population' AS table_name, msno FROM train_population
UNION ALL SELECT 'score_population', msno FROM score_population
UNION ALL SELECT 'members', msno FROM members
UNION ALL SELECT 'payments', msno FROM payments
UNION ALL SELECT 'activity_logs', msno FROM activity_logs
