-- Mean, exact median and maximum of ln(1 + amount) per class (4 dp).
WITH x AS (SELECT class, ln(1 + CAST(amount AS DOUBLE)) AS v FROM card_transactions)
SELECT class::INTEGER AS class, ROUND(AVG(v), 4) AS mean_log_amount, ROUND(quantile_cont(v, 0.5), 4) AS median_log_amount,
       ROUND(MAX(v), 4) AS max_log_amount
FROM x GROUP BY class
