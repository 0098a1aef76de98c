-- uses: matrix_cells
WITH sides AS (
    SELECT feature, population, count(*) - count(value) AS missing, avg(value) AS mean,
           if(count(DISTINCT value) > 1, stddev_samp(value), NULL) AS sd
    FROM matrix_cells
    WHERE feature_no > 0
    GROUP BY feature, population
)
SELECT feature, t.missing AS train_nulls, s.missing AS score_nulls,
       t.mean AS train_mean, s.mean AS score_mean, t.sd AS train_sd,
       if(abs(s.mean - t.mean) / t.sd < 1e-9, 0, (s.mean - t.mean) / t.sd) AS shift
FROM (FROM sides WHERE population = 'train') t
JOIN (FROM sides WHERE population = 'score') s USING (feature)
