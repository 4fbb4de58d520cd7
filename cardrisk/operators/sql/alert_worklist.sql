-- Monitored transactions with at least one alert.
WITH a AS (SELECT DISTINCT * FROM fraud_alerts),
pa AS (
    SELECT transaction_id, COUNT(*) AS n, MAX(risk_score) AS mx,
           string_agg(DISTINCT alert_source, ' | ' ORDER BY alert_source) AS src
    FROM a GROUP BY transaction_id
),
rf AS (
    SELECT transaction_id, arg_max(fraud_probability, (prediction_timestamp, prediction_id)) AS p
    FROM model_predictions WHERE model_name = 'random_forest' AND split = 'test' GROUP BY transaction_id
)
SELECT t.transaction_id, CAST(FLOOR(t.transaction_time / 3600) AS INTEGER) AS hour_since_start,
       ((((t.transaction_time % 86400) + 86400) % 86400) / 3600) AS hour_of_day,
       CAST(FLOOR(t.transaction_time / 86400) AS INTEGER) AS day_index, CAST(t.amount AS DOUBLE) AS amount,
       t.class::INTEGER AS class, COALESCE(pa.n, 0)::INTEGER AS alert_count,
       COALESCE(CAST(pa.mx AS DOUBLE), 0.0) AS max_risk_score, COALESCE(pa.src, '') AS alert_sources,
       CAST(rf.p AS DOUBLE) AS rf_probability_test
FROM card_transactions t LEFT JOIN pa USING (transaction_id) LEFT JOIN rf USING (transaction_id)
WHERE COALESCE(pa.n, 0) >= 1
