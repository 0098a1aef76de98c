SELECT msno, 0.1::DOUBLE AS is_churn FROM score_population
