-- Class weights n / (2 n_class) over all ledger rows.
WITH c AS (SELECT class, COUNT(*) AS n_class FROM card_transactions GROUP BY class)
SELECT class::INTEGER AS class, n_class::BIGINT AS n_class, CAST(SUM(n_class) OVER () AS DOUBLE) / (2.0 * n_class) AS weight FROM c
