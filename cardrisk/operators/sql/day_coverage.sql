-- Rows and first and last second per day of the timeline.
SELECT CAST(FLOOR(transaction_time / 86400) AS INTEGER) AS day_index, COUNT(*)::BIGINT AS n,
       MIN(transaction_time) AS first_second, MAX(transaction_time) AS last_second
FROM card_transactions GROUP BY 1
