-- uses: compared_values
WITH spreads AS (
    SELECT attribute, is_churn,
           stddev_samp(value) * pow(count(*), -1 / 5) AS bandwidth,
           min(value) - 3 * bandwidth AS low,
           max(value) + 3 * bandwidth AS high
    FROM compared_values
    GROUP BY attribute, is_churn
    HAVING count(DISTINCT value) > 1
),
curves AS (
    SELECT attribute, is_churn, point, bandwidth, low + (high - low) * point / 99 AS x,
           avg(exp(-pow((low + (high - low) * point / 99 - value) / bandwidth, 2) / 2))
               / (bandwidth * sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(100))::INT AS point FROM spreads)
    JOIN compared_values USING (attribute, is_churn)
    GROUP BY attribute, is_churn, point, bandwidth, low, high
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
