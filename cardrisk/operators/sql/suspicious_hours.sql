-- Whole hours whose rounded lift (100 = global rate) exceeds 150, highest first.
WITH h AS (
    SELECT CAST(FLOOR(((((transaction_time % 86400) + 86400) % 86400) / 3600)) AS INTEGER) AS hour, COUNT(*) AS candidates, COUNT(*) FILTER (WHERE class = 1) AS known_fraud,
           AVG(amount) AS avg_amount
    FROM card_transactions GROUP BY 1
), tot AS (SELECT SUM(candidates) AS n, SUM(known_fraud) AS p FROM h),
l AS (
    SELECT h.*, ROUND((CAST(known_fraud AS DOUBLE) * 100.0 / candidates) / NULLIF(CAST(p AS DOUBLE) * 1.0 / n, 0), 2) AS lift
    FROM h, tot
)
SELECT hour, lift, candidates::BIGINT AS candidates, known_fraud::BIGINT AS known_fraud,
       CAST(ROUND(avg_amount, 2) AS DOUBLE) AS avg_candidate_amount
FROM l WHERE lift > 150 ORDER BY lift DESC, hour
