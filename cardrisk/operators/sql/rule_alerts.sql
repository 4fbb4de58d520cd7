-- One alert per hit of the three default rules (amount above a ledger quantile, with gap or hour conditions).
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
SELECT transaction_id, 'rule_high_value' AS alert_source, 'HIGH_VALUE' AS alert_type, 0.70 ::DOUBLE AS risk_score, 'New' AS alert_status FROM hits WHERE h1
UNION ALL
SELECT transaction_id, 'rule_high_value_rapid', 'HIGH_VALUE_RAPID', 0.85::DOUBLE, 'New' FROM hits WHERE h2
UNION ALL
SELECT transaction_id, 'rule_night_high_value', 'NIGHT_HIGH_VALUE', 0.55::DOUBLE, 'New' FROM hits WHERE h3
