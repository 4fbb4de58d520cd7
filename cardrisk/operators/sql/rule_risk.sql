-- Per transaction: the default rules it hits in rule order, their count and combined risk 1 - prod(1 - weight).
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
)
SELECT transaction_id,
       concat_ws(';', CASE WHEN h1 THEN 'rule_high_value' END, CASE WHEN h2 THEN 'rule_high_value_rapid' END,
                      CASE WHEN h3 THEN 'rule_night_high_value' END) AS rules_triggered,
       (h1::INTEGER + h2::INTEGER + h3::INTEGER) AS n_rules,
       round_even(1.0 - (CASE WHEN h1 THEN 1.0 - 0.70 ELSE 1.0 END) * (CASE WHEN h2 THEN 1.0 - 0.85 ELSE 1.0 END)
                      * (CASE WHEN h3 THEN 1.0 - 0.55 ELSE 1.0 END), 4) AS risk_score
FROM hits
