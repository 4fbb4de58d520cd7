-- Counts and shares of legitimate and fraudulent rows, both rows always present.
WITH c AS (SELECT COUNT(*) FILTER (WHERE class = 0) AS n0, COUNT(*) FILTER (WHERE class = 1) AS n1 FROM card_transactions)
SELECT 'legitimate' AS label, n0::BIGINT AS count, CAST(n0 AS DOUBLE) * 100.0 / NULLIF(CAST(n0 + n1 AS DOUBLE), 0) AS share_pct FROM c
UNION ALL
SELECT 'fraud', n1::BIGINT, CAST(n1 AS DOUBLE) * 100.0 / NULLIF(CAST(n0 + n1 AS DOUBLE), 0) FROM c
