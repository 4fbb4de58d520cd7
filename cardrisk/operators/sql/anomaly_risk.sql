-- Anomaly scores scaled to a 0..1 risk (1 most anomalous, 4 dp half to even) with the ledger class.
WITH mm AS (SELECT MAX(anomaly_score) AS mx, MIN(anomaly_score) AS mn FROM anomaly_scores)
SELECT s.transaction_id, s.anomaly_score,
       round_even(CASE WHEN mx > mn THEN (mx - s.anomaly_score) / (mx - mn) ELSE 0.0 END, 4) AS risk_score,
       t.class::INTEGER AS class
FROM anomaly_scores s CROSS JOIN mm LEFT JOIN card_transactions t USING (transaction_id)
