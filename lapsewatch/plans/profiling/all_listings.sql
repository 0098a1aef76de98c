-- uses: roster
SELECT msno, population, cutoff, is_churn FROM roster
UNION ALL
SELECT msno, 'prior', DATE '2016-12-31', is_churn FROM prior_population
