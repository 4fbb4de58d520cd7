-- Per whole hour of the daily cycle: alerted transactions flagged by rules only, the anomaly detector only, or both.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts),
f AS (
    SELECT transaction_id,
           MAX(CASE WHEN starts_with(alert_source, 'rule_') THEN 1 ELSE 0 END) AS r,
           MAX(CASE WHEN alert_source = 'isolation_forest' THEN 1 ELSE 0 END) AS an
    FROM a GROUP BY transaction_id
),
j AS (
    SELECT CAST(FLOOR((((t.transaction_time % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour, f.r, f.an, t.class
    FROM f JOIN card_transactions t USING (transaction_id)
)
SELECT hour,
       COUNT(*) FILTER (WHERE r = 1 AND an = 0)::BIGINT AS rules_only,
       COUNT(*) FILTER (WHERE r = 0 AND an = 1)::BIGINT AS anomaly_only,
       COUNT(*) FILTER (WHERE r = 1 AND an = 1)::BIGINT AS both,
       COUNT(*) FILTER (WHERE r = 1 AND an = 0 AND class = 1)::BIGINT AS rules_only_fraud,
       COUNT(*) FILTER (WHERE r = 0 AND an = 1 AND class = 1)::BIGINT AS anomaly_only_fraud,
       COUNT(*) FILTER (WHERE r = 1 AND an = 1 AND class = 1)::BIGINT AS both_fraud
FROM j GROUP BY hour
