-- Distinct alerts per source in four risk bands.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts)
SELECT alert_source,
       CASE WHEN risk_score >= 0.9 THEN '1 high >=0.90' WHEN risk_score >= 0.7 THEN '2 medium 0.70-0.89'
            WHEN risk_score >= 0.5 THEN '3 low 0.50-0.69' ELSE '4 very-low <0.50' END AS risk_bucket,
       COUNT(*)::BIGINT AS alerts
FROM a GROUP BY 1, 2
