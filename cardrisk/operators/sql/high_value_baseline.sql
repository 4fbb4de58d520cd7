-- Yield of flagging amounts above the exact 99th percentile.
WITH thr AS (SELECT quantile_cont(CAST(amount * 100 AS DOUBLE), 0.99) AS c FROM card_transactions),
tot AS (SELECT COUNT(*) FILTER (WHERE class = 1) AS p FROM card_transactions),
f AS (SELECT t.class FROM card_transactions t, thr WHERE CAST(t.amount * 100 AS DOUBLE) > thr.c)
SELECT (SELECT ROUND(c) / 100 FROM thr) AS threshold_amount,
       COUNT(*)::BIGINT AS alerts,
       SUM(CASE WHEN class = 1 THEN 1 ELSE 0 END)::BIGINT AS fraud_captured,
       ROUND(CAST(SUM(CASE WHEN class = 1 THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 2) AS precision_pct,
       ROUND(CAST(SUM(CASE WHEN class = 1 THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / NULLIF(CAST((SELECT p FROM tot) AS DOUBLE), 0), 2) AS recall_pct
FROM f
