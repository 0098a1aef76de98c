SELECT DISTINCT msno FROM payments
