SELECT count(t.msno) AS train_keys,
       count(s.msno) AS score_keys,
       count(*) FILTER (t.msno = s.msno) AS both_keys,
       count(*) AS either_keys,
       count(*) FILTER (s.msno IS NULL) AS train_only,
       count(*) FILTER (t.msno IS NULL) AS score_only
FROM train_population t FULL JOIN score_population s ON t.msno = s.msno
