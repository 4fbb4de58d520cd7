-- Distinct alerts by source, type and status: count, mean and maximum risk and share.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts)
SELECT alert_source, alert_type, alert_status, COUNT(*)::BIGINT AS alerts,
       CAST(ROUND(AVG(risk_score), 3) AS DOUBLE) AS avg_risk, CAST(MAX(risk_score) AS DOUBLE) AS max_risk,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER (), 3) AS share_pct
FROM a GROUP BY alert_source, alert_type, alert_status
