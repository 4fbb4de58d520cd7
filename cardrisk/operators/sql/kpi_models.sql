-- Per-model sums of the confusion view's percentages.
WITH p AS (
    SELECT p.model_name, p.predicted_label, t.class
    FROM model_predictions p JOIN card_transactions t USING (transaction_id) WHERE p.split = 'test'
), c AS (
    SELECT model_name, COUNT(*) AS test_rows,
           COUNT(*) FILTER (WHERE predicted_label = 1 AND class = 1) AS tp,
           COUNT(*) FILTER (WHERE predicted_label = 1 AND class = 0) AS fp,
           COUNT(*) FILTER (WHERE predicted_label = 0 AND class = 1) AS fn,
           COUNT(*) FILTER (WHERE predicted_label = 0 AND class = 0) AS tn
    FROM p GROUP BY model_name
), v AS (
    SELECT model_name, test_rows::BIGINT AS test_rows, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
           ROUND(CAST(tp AS DOUBLE) * 100.0 / NULLIF(CAST(tp + fp AS DOUBLE), 0), 2) AS precision_pct,
           ROUND(CAST(tp AS DOUBLE) * 100.0 / NULLIF(CAST(tp + fn AS DOUBLE), 0), 2) AS recall_pct,
           ROUND(CAST(2 * tp AS DOUBLE) * 100.0 / NULLIF(CAST(2 * tp + fp + fn AS DOUBLE), 0), 2) AS f1_pct
    FROM c
)
SELECT model_name, SUM(precision_pct) AS precision_pct_sum, SUM(recall_pct) AS recall_pct_sum, SUM(f1_pct) AS f1_pct_sum
FROM v GROUP BY model_name
