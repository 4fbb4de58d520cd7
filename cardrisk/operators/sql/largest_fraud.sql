-- The ten largest fraudulent transactions.
SELECT transaction_id, transaction_time, ((((transaction_time % 86400) + 86400) % 86400) / 3600) AS hour_of_day, amount, ln(1 + CAST(amount AS DOUBLE)) AS amount_log
FROM card_transactions WHERE class = 1 ORDER BY amount DESC, transaction_id LIMIT 10
