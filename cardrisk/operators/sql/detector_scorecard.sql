-- Rules, anomaly detector and classifiers on the held-out transactions, with the fraud that only one of them flags.
WITH held_out AS (
  SELECT transaction_id, class FROM card_transactions
  WHERE transaction_id IN (SELECT transaction_id FROM model_predictions WHERE model_name = 'random_forest' AND split = 'test')
), gaps AS (
  SELECT *, transaction_time - lag(transaction_time) OVER (ORDER BY transaction_time, transaction_id) AS gap FROM card_transactions
), amounts AS (
  SELECT list(CAST(amount AS DOUBLE) ORDER BY amount) AS a FROM card_transactions
), places AS (
  SELECT *, amount_quantile * (len(a) - 1) AS place FROM rule_catalog, amounts
), cuts AS (
  SELECT * EXCLUDE (a), a[floor(place)::INT + 1] + (place - floor(place)) * (a[ceil(place)::INT + 1] - a[floor(place)::INT + 1]) AS cut FROM places
), risks AS (
  SELECT transaction_id, round_even((max(anomaly_score) OVER () - anomaly_score) / (max(anomaly_score) OVER () - min(anomaly_score) OVER ()), 4) AS risk
  FROM anomaly_scores
), latest AS (
  SELECT transaction_id, model_name, arg_max(predicted_label, (prediction_timestamp, prediction_id)) AS label
  FROM model_predictions WHERE split = 'test' GROUP BY ALL
), flags AS (
  SELECT 'rules' AS detector, transaction_id FROM gaps JOIN cuts ON amount > cut
    AND (max_gap_sec IS NULL OR gap <= max_gap_sec) AND (max_hour_of_day IS NULL OR (transaction_time % 86400) / 3600 < max_hour_of_day)
  UNION
  SELECT 'isolation_forest', transaction_id FROM (SELECT * FROM risks JOIN held_out USING (transaction_id) ORDER BY risk DESC, transaction_id LIMIT 200)
  UNION
  SELECT model_name, transaction_id FROM latest WHERE label = 1
), counted AS (
  SELECT detector, class, count(*) OVER (PARTITION BY transaction_id) AS detectors FROM flags JOIN held_out USING (transaction_id)
), names AS (
  SELECT 'rules' AS detector UNION SELECT 'isolation_forest' UNION SELECT model_name FROM latest
)
SELECT n.detector, count(class) AS alerts, count(*) FILTER (WHERE class = 1) AS fraud_caught, count(*) FILTER (WHERE class = 1 AND detectors = 1) AS caught_alone,
       coalesce(100.0 * count(*) FILTER (WHERE class = 1) / nullif(count(class), 0), 0) AS precision_pct,
       coalesce(100.0 * count(*) FILTER (WHERE class = 1) / nullif((SELECT count(*) FROM held_out WHERE class = 1), 0), 0) AS recall_pct,
       coalesce(100.0 * count(class) / nullif((SELECT count(*) FROM held_out), 0), 0) AS alert_rate_pct
FROM names n LEFT JOIN counted c ON c.detector = n.detector GROUP BY n.detector
