-- uses: transaction_dynamics
SELECT population, msno, COLUMNS('_(no)?eq_(count|freq)$')
FROM transaction_dynamics
