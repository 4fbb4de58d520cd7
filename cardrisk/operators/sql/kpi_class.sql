-- Headline totals: rows, positives and rate (0 when empty).
WITH v AS (SELECT class, COUNT(*) AS txns FROM card_transactions GROUP BY class)
SELECT COALESCE(SUM(txns), 0)::BIGINT AS txns, COALESCE(SUM(txns) FILTER (WHERE class = 1), 0)::BIGINT AS fraud_txns,
       COALESCE(CAST(COALESCE(SUM(txns) FILTER (WHERE class = 1), 0) AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(txns) AS DOUBLE), 0), 0.0) AS fraud_rate_pct
FROM v
