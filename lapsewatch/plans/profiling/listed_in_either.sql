SELECT msno FROM train_population UNION SELECT msno FROM score_population
