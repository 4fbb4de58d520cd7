-- Rows, share (3 dp) and exact total amount per class.
SELECT class::INTEGER AS class, COUNT(*)::BIGINT AS txns,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER (), 3) AS share_pct,
       CAST(SUM(amount) AS DECIMAL(18, 2)) AS total_amount
FROM card_transactions GROUP BY class
