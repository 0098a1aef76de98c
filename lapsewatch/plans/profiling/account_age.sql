-- uses: roster, dated_members
SELECT msno, registered_on, (DATE '2017-02-28' - registered_on)::INT AS account_age_days, is_churn
FROM dated_members LEFT JOIN train_population USING (msno)
WHERE msno IN (SELECT msno FROM roster)
