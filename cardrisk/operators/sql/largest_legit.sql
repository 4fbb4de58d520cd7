-- The ten largest legitimate transactions.
SELECT transaction_id, transaction_time, amount, ln(1 + CAST(amount AS DOUBLE)) AS amount_log
FROM card_transactions WHERE class = 0 ORDER BY amount DESC, transaction_id LIMIT 10
