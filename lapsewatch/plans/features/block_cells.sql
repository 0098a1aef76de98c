-- Every value of the five feature blocks.
-- uses: transaction_profile, transaction_dynamics
-- uses: activity_monthly, activity_weekly, activity_prior_years
SELECT 'transaction_profile' AS block, * FROM transaction_profile
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (population, msno))))
UNION ALL
SELECT 'transaction_dynamics', * FROM transaction_dynamics
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (population, msno))))
UNION ALL
SELECT 'activity_monthly', * FROM activity_monthly
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (population, msno))))
UNION ALL
SELECT 'activity_weekly', * FROM activity_weekly
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (population, msno))))
UNION ALL
SELECT 'activity_prior_years', * FROM activity_prior_years
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (population, msno))))
