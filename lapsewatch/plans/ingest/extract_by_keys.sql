SELECT * FROM payments WHERE msno IN (SELECT msno FROM train_population)
