-- Test positives caught by the anomaly top 200 only, the classifier only, or both.
WITH mm AS (SELECT MAX(anomaly_score) AS mx, MIN(anomaly_score) AS mn FROM anomaly_scores),
risk AS (
    SELECT transaction_id, round_even(CASE WHEN mx > mn THEN (mx - anomaly_score) / (mx - mn) ELSE 0.0 END, 4) AS r
    FROM anomaly_scores CROSS JOIN mm
),
test AS (
    SELECT t.transaction_id, t.class FROM card_transactions t
    WHERE t.transaction_id IN (SELECT transaction_id FROM model_predictions WHERE model_name = 'random_forest' AND split = 'test')
),
top_if AS (
    SELECT transaction_id FROM (
        SELECT test.transaction_id, ROW_NUMBER() OVER (ORDER BY r DESC, test.transaction_id) AS rn
        FROM test JOIN risk USING (transaction_id)
    ) WHERE rn <= 200
),
rf AS (
    SELECT transaction_id, arg_max(predicted_label, (prediction_timestamp, prediction_id)) AS lab
    FROM model_predictions WHERE model_name = 'random_forest' AND split = 'test' GROUP BY transaction_id
),
flags AS (
    SELECT test.transaction_id, top_if.transaction_id IS NOT NULL AS f_if, COALESCE(rf.lab = 1, false) AS f_rf
    FROM test LEFT JOIN top_if USING (transaction_id) LEFT JOIN rf USING (transaction_id)
    WHERE test.class = 1
),
cats(category) AS (VALUES ('IF_only'), ('RF_only'), ('both'))
SELECT category,
       (SELECT COUNT(*) FROM flags WHERE CASE category WHEN 'IF_only' THEN f_if AND NOT f_rf
                                                        WHEN 'RF_only' THEN f_rf AND NOT f_if
                                                        ELSE f_if AND f_rf END)::BIGINT AS fraud_rows
FROM cats
