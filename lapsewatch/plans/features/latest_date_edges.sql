-- uses: transaction_dynamics
SELECT population, msno, COLUMNS('_date_max_is_month_')
FROM transaction_dynamics
