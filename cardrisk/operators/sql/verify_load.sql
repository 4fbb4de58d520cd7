-- Rows, positives and amount range of the stored ledger.
SELECT COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE class = 1)::BIGINT AS positives,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM card_transactions
