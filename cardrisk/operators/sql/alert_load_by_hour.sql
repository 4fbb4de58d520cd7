-- Distinct alerts per whole hour of the daily cycle and source: alerts, transactions alerted, positives among them.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts),
j AS (
    SELECT CAST(FLOOR((((t.transaction_time % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour,
           a.alert_source, a.transaction_id, t.class
    FROM a JOIN card_transactions t USING (transaction_id)
)
SELECT hour, alert_source, COUNT(*)::BIGINT AS alerts, COUNT(DISTINCT transaction_id)::BIGINT AS transactions,
       COUNT(DISTINCT transaction_id) FILTER (WHERE class = 1)::BIGINT AS fraud_transactions
FROM j GROUP BY hour, alert_source
