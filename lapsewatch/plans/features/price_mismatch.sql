-- uses: transaction_dynamics
SELECT population, msno, COLUMNS('^plan_actual_')
FROM transaction_dynamics
