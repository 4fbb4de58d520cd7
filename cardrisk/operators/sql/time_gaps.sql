-- Seconds since the previous transaction in (time, id) order.
SELECT transaction_id, transaction_time,
       transaction_time - LAG(transaction_time) OVER (ORDER BY transaction_time, transaction_id) AS gap_sec
FROM card_transactions
