-- Amount mean, quartiles, 99th percentile and maximum per class (2 dp, half away from zero).
WITH c AS (SELECT class, amount, CAST(amount * 100 AS DOUBLE) AS cents FROM card_transactions)
SELECT class::INTEGER AS class,
       COUNT(*)::BIGINT AS n,
       CAST((2 * SUM(CAST(amount * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS mean_amount,
       ROUND(quantile_cont(cents, 0.5)) / 100 AS median_amount,
       ROUND(quantile_cont(cents, 0.25)) / 100 AS q25_amount,
       ROUND(quantile_cont(cents, 0.75)) / 100 AS q75_amount,
       ROUND(quantile_cont(cents, 0.99)) / 100 AS q99_amount,
       CAST(MAX(amount) AS DOUBLE) AS max_amount
FROM c
GROUP BY class
