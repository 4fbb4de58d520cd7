-- Transitions between alert statuses per day; a change to the status already held is none.
WITH valid AS (
  SELECT DISTINCT * FROM alert_status_changes
  WHERE new_status IN ('New', 'Under Review', 'Escalated', 'Closed')
), moves AS (
  SELECT *, lag(new_status, 1, 'New') OVER (PARTITION BY alert_id ORDER BY changed_at, change_id) AS from_status FROM valid
)
SELECT CAST(changed_at AS DATE) AS change_date, from_status, new_status AS to_status, count(*) AS transitions, count(DISTINCT alert_id) AS alerts
FROM moves
WHERE from_status <> new_status
GROUP BY ALL
