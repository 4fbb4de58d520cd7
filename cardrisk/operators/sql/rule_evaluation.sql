-- Alerts, precision, recall and alert rate per default rule with hits, then ANY_RULE (3 dp, half to even).
WITH thr AS (
    SELECT quantile_cont(CAST(amount * 100 AS DOUBLE), 0.99) / 100 AS p99,
           quantile_cont(CAST(amount * 100 AS DOUBLE), 0.90) / 100 AS p90,
           quantile_cont(CAST(amount * 100 AS DOUBLE), 0.95) / 100 AS p95
    FROM card_transactions
), g AS (
    SELECT transaction_id, class, CAST(amount AS DOUBLE) AS amt, ((((transaction_time % 86400) + 86400) % 86400) / 3600) AS hod,
           transaction_time - LAG(transaction_time) OVER (ORDER BY transaction_time, transaction_id) AS gap
    FROM card_transactions
), hits AS (
    SELECT g.transaction_id, g.class,
           COALESCE(amt > p99, false) AS h1,
           COALESCE(amt > p90 AND gap IS NOT NULL AND gap <= 1, false) AS h2,
           COALESCE(amt > p95 AND hod < 6, false) AS h3
    FROM g, thr
), tot AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE class = 1) AS p FROM hits),
per AS (
    SELECT 'rule_high_value' AS rule, 0 AS k, COUNT(*) FILTER (WHERE h1) AS a, COUNT(*) FILTER (WHERE h1 AND class = 1) AS f FROM hits
    UNION ALL SELECT 'rule_high_value_rapid', 0, COUNT(*) FILTER (WHERE h2), COUNT(*) FILTER (WHERE h2 AND class = 1) FROM hits
    UNION ALL SELECT 'rule_night_high_value', 0, COUNT(*) FILTER (WHERE h3), COUNT(*) FILTER (WHERE h3 AND class = 1) FROM hits
    UNION ALL SELECT 'ANY_RULE', 1, COUNT(*) FILTER (WHERE h1 OR h2 OR h3), COUNT(*) FILTER (WHERE (h1 OR h2 OR h3) AND class = 1) FROM hits
)
SELECT rule, a::BIGINT AS alerts, f::BIGINT AS fraud_alerts,
       COALESCE(round_even(CAST(f AS DOUBLE) * 100.0 / NULLIF(CAST(a AS DOUBLE), 0), 3), 0.0) AS precision_pct,
       COALESCE(round_even(CAST(f AS DOUBLE) * 100.0 / NULLIF(CAST(p AS DOUBLE), 0), 3), 0.0) AS recall_pct,
       COALESCE(round_even(CAST(a AS DOUBLE) * 100.0 / NULLIF(CAST(n AS DOUBLE), 0), 3), 0.0) AS alert_rate_pct
FROM per, tot WHERE a > 0 OR k = 1
