-- The fifteen rows with the shortest gaps of at most a second, largest amounts first.
WITH gaps AS (
    SELECT transaction_id, transaction_time, class, amount,
           transaction_time - LAG(transaction_time) OVER (ORDER BY transaction_time, transaction_id) AS gap
    FROM card_transactions
)
SELECT transaction_id, transaction_time, class, amount, ROUND(gap, 2) AS gap_sec
FROM gaps WHERE gap <= 1 ORDER BY gap, amount DESC, transaction_id LIMIT 15
