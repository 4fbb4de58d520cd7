-- Row counts of the three stored tables.
SELECT (SELECT COUNT(*) FROM card_transactions)::BIGINT AS transactions,
       (SELECT COUNT(*) FROM model_predictions)::BIGINT AS predictions,
       (SELECT COUNT(*) FROM fraud_alerts)::BIGINT AS alerts
