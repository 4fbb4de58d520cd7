-- Exactly ceil(0.002 N) riskiest scored rows, ties by lower id.
WITH mm AS (SELECT MAX(anomaly_score) AS mx, MIN(anomaly_score) AS mn, COUNT(*) AS n FROM anomaly_scores),
r AS (
    SELECT s.transaction_id, round_even(CASE WHEN mx > mn THEN (mx - s.anomaly_score) / (mx - mn) ELSE 0.0 END, 4) AS risk_score
    FROM anomaly_scores s CROSS JOIN mm
), k AS (SELECT CAST(CEIL(0.002 * n) AS BIGINT) AS k FROM mm),
o AS (SELECT r.*, ROW_NUMBER() OVER (ORDER BY risk_score DESC, transaction_id) AS rn FROM r)
SELECT o.transaction_id, o.risk_score, t.class::INTEGER AS class
FROM o CROSS JOIN k LEFT JOIN card_transactions t USING (transaction_id)
WHERE rn <= k.k
