-- Rows breaking the amount, label and id rules.
SELECT COUNT(*) FILTER (WHERE amount < 0)::BIGINT AS bad_amounts,
       COUNT(*) FILTER (WHERE class IS NOT NULL AND class NOT IN (0, 1))::BIGINT AS bad_labels,
       COUNT(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_ids
FROM card_transactions
