-- The twenty legitimate rows nearest in time to a positive within 60 seconds.
WITH pos AS (SELECT transaction_time AS pt, MIN(transaction_id) AS pid FROM card_transactions WHERE class = 1 GROUP BY 1),
pairs AS (
    SELECT n.transaction_id, n.transaction_time, n.amount, p.pid, abs(n.transaction_time - p.pt) AS d
    FROM card_transactions n JOIN pos p ON abs(n.transaction_time - p.pt) <= 60
    WHERE n.class = 0
),
best AS (SELECT transaction_id, transaction_time, amount, arg_min(pid, (d, pid)) AS ref_fraud_id, MIN(d) AS d FROM pairs GROUP BY ALL)
SELECT transaction_id, transaction_time, amount, ref_fraud_id, ROUND(d, 1) AS delta_from_fraud_sec
FROM best ORDER BY d, transaction_id LIMIT 20
