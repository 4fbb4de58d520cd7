-- Overall rows, positives and fraud rate of the ledger.
SELECT COUNT(*)::BIGINT AS total,
       COUNT(*) FILTER (WHERE class = 1)::BIGINT AS fraud,
       ROUND(CAST(COUNT(*) FILTER (WHERE class = 1) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS fraud_rate_pct
FROM card_transactions
