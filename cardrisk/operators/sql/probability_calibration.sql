-- Predicted against observed fraud rates per model and tenth of the probability range.
WITH pairs AS (
  SELECT model_name, fraud_probability AS p, CAST(class = 1 AS INT) AS label
  FROM model_predictions JOIN card_transactions USING (transaction_id)
  WHERE split = 'test'
)
SELECT model_name, CAST(least(greatest(floor(p * 10), 0), 9) AS INT) AS bin_no, count(*) AS predictions, sum(label) AS positives,
       avg(CAST(p AS DOUBLE)) AS mean_probability, avg(label) AS fraud_rate, avg(pow(CAST(p AS DOUBLE) - label, 2)) AS brier_score
FROM pairs GROUP BY 1, 2
