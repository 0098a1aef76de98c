-- Both populations, each with its cutoff. The scoring label is a placeholder.
SELECT 'train' AS population, DATE '2017-01-31' AS cutoff, msno, is_churn FROM train_population
UNION ALL
SELECT 'score', DATE '2017-02-28', msno, NULL FROM score_population
