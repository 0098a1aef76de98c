-- uses: training_cells
SELECT feature, feature_no,
       least(count(*), 9)::INT AS distinct_values,
       if(count(*) <= 8, max(times) / sum(times), NULL) AS top_share,
       coalesce(top_share <= 0.8, true) AS kept
FROM (SELECT feature, feature_no, value, count(*) AS times FROM training_cells GROUP BY ALL)
WHERE feature_no > 0
GROUP BY feature, feature_no
