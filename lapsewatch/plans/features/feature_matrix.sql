-- uses: roster, transaction_profile, activity_monthly, transaction_dynamics, activity_weekly
-- uses: profile_features
SELECT * EXCLUDE (cutoff)
FROM roster
JOIN transaction_profile USING (population, msno)
JOIN activity_monthly USING (population, msno)
JOIN transaction_dynamics USING (population, msno)
JOIN activity_weekly USING (population, msno)
LEFT JOIN profile_features USING (msno)
