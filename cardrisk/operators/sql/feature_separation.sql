-- The eight components with the largest absolute class-mean difference, with Cohen's d (4 dp).
WITH long AS (UNPIVOT (SELECT class, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28 FROM card_transactions) ON v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28 INTO NAME f VALUE x),
s AS (
    SELECT f, AVG(x) FILTER (WHERE class = 1) AS m1, AVG(x) FILTER (WHERE class = 0) AS m0,
           STDDEV_SAMP(x) FILTER (WHERE class = 1) AS s1, STDDEV_SAMP(x) FILTER (WHERE class = 0) AS s0
    FROM long GROUP BY f
), d AS (
    SELECT 'v' || lpad(substr(f, 2), 2, '0') AS feat, m1, m0, m1 - m0 AS diff,
           CASE WHEN sqrt((s1 * s1 + s0 * s0) / 2) > 0 THEN (m1 - m0) / sqrt((s1 * s1 + s0 * s0) / 2) END AS d
    FROM s
)
SELECT feat, ROUND(m1, 4) AS fraud_mean, ROUND(m0, 4) AS legit_mean, ROUND(diff, 4) AS mean_diff, ROUND(d, 4) AS cohens_d
FROM d ORDER BY abs(diff) DESC NULLS LAST, feat LIMIT 8
