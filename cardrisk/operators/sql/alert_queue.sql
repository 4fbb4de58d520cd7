-- Distinct alerts by source and status: count, mean and maximum risk (4 dp).
WITH a AS (SELECT DISTINCT * FROM fraud_alerts)
SELECT alert_source, alert_status, COUNT(*)::BIGINT AS n,
       CAST(ROUND(AVG(risk_score), 4) AS DOUBLE) AS avg_risk_score, CAST(MAX(risk_score) AS DOUBLE) AS max_risk_score
FROM a GROUP BY alert_source, alert_status
