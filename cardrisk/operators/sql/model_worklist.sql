-- The fifty highest-probability predictions across models with each one's rank in its model.
WITH j AS (
    SELECT p.model_name, p.transaction_id, t.amount, t.class, p.fraud_probability, p.predicted_label,
           p.prediction_timestamp,
           ROW_NUMBER() OVER (PARTITION BY p.model_name
                              ORDER BY p.fraud_probability DESC, p.transaction_id, p.prediction_id) AS rank_in_model,
           p.prediction_id
    FROM model_predictions p JOIN card_transactions t USING (transaction_id)
)
SELECT model_name, transaction_id, amount, class, fraud_probability, predicted_label, prediction_timestamp,
       rank_in_model::INTEGER AS rank_in_model
FROM j ORDER BY fraud_probability DESC, model_name, transaction_id, prediction_id LIMIT 50
