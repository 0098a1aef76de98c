-- uses: roster, block_cells
SELECT population, block, feature, cutoff,
       count(*) AS row_count,
       count(value) AS filled_count,
       min(value) AS min_value,
       max(value) AS max_value,
       sum(abs(value)) AS abs_sum
FROM block_cells JOIN roster USING (population, msno)
GROUP BY ALL
