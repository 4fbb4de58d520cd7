-- Seconds since the previous transaction in (time, id) order, by the later row's class (1 dp).
WITH g AS (
    SELECT class, transaction_time - LAG(transaction_time) OVER (ORDER BY transaction_time, transaction_id) AS gap
    FROM card_transactions
)
SELECT class::INTEGER AS class, COUNT(*)::BIGINT AS n_gaps, ROUND(AVG(gap), 1) AS mean_gap_sec,
       ROUND(quantile_cont(gap, 0.5), 1) AS median_gap_sec, ROUND(quantile_cont(gap, 0.05), 1) AS p05_gap_sec
FROM g WHERE gap IS NOT NULL GROUP BY class
