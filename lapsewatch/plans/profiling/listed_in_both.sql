SELECT msno FROM train_population JOIN score_population USING (msno)
