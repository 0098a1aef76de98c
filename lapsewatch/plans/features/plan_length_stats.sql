-- uses: transaction_profile
SELECT population, msno, COLUMNS('^trans_plan_days_')
FROM transaction_profile
