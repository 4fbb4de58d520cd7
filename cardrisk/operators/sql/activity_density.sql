-- Share of rows per two-hour bin of the daily cycle, bins by rounding half to even.
WITH b AS (SELECT CAST(2 * round_even(((((transaction_time % 86400) + 86400) % 86400) / 3600) / 2, 0) AS INTEGER) AS bin_start FROM card_transactions)
SELECT bin_start, bin_start + 2 AS bin_end, COUNT(*)::BIGINT AS txns,
       ROUND(CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER (), 3) AS share_pct
FROM b GROUP BY bin_start
