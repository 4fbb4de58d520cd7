-- Count, minimum, exact median and maximum amount per class.
SELECT class::INTEGER AS class, COUNT(*)::BIGINT AS n, MIN(amount) AS min_amount,
       quantile_cont(CAST(amount * 100 AS DOUBLE), 0.5) / 100 AS median_amount, MAX(amount) AS max_amount
FROM card_transactions GROUP BY class
