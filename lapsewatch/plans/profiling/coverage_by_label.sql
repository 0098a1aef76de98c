SELECT is_churn,
       count(*) AS subscribers,
       count(*) FILTER (msno IN (SELECT msno FROM score_population)) AS in_score,
       count(*) FILTER (msno IN (SELECT msno FROM members)) AS in_members
FROM train_population
GROUP BY is_churn
