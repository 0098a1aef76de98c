-- uses: dated_members, known_payments
WITH known AS (
    SELECT msno, max(membership_expire_date) AS expiry
    FROM known_payments
    WHERE population = 'train'
    GROUP BY msno
)
SELECT CASE sign(expires_on - expiry) WHEN 1 THEN 'later' WHEN 0 THEN 'equal'
                                      WHEN -1 THEN 'earlier' ELSE 'missing' END AS relation,
       count(*) AS subscribers,
       count(*) FILTER (is_churn = 1) AS churners,
       avg(is_churn) AS churn_rate,
       median((expires_on - expiry)::DOUBLE) AS median_days
FROM train_population LEFT JOIN dated_members USING (msno) LEFT JOIN known USING (msno)
GROUP BY relation
