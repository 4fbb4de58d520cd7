-- Rows per class and their share of all rows (4 dp).
SELECT class::INTEGER AS class, COUNT(*)::BIGINT AS n,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER (), 4) AS share_pct
FROM card_transactions GROUP BY class
