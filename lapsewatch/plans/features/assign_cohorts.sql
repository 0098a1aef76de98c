-- uses: roster, known_payments
SELECT population, msno,
       CASE WHEN seq IS NOT NULL THEN 'history'
            WHEN msno IN (SELECT msno FROM members) THEN 'profile_only'
            ELSE 'unknown' END AS cohort
FROM roster LEFT JOIN (FROM known_payments WHERE nth = 1) USING (population, msno)
