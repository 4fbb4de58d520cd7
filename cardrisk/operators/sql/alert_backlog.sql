-- Open and escalated alerts of each source at the end of each day, and the mean age of the open ones.
WITH alerts AS (
  SELECT DISTINCT * FROM fraud_alerts
), valid AS (
  SELECT DISTINCT c.* FROM alert_status_changes c JOIN alerts USING (alert_id)
  WHERE new_status IN ('New', 'Under Review', 'Escalated', 'Closed')
), days AS (
  SELECT CAST(created_at AS DATE) AS day FROM alerts UNION SELECT CAST(changed_at AS DATE) FROM valid
), states AS (
  SELECT d.day, a.alert_source, a.created_at,
         coalesce((SELECT arg_max(new_status, (v.changed_at, v.change_id)) FROM valid v
                   WHERE v.alert_id = a.alert_id AND v.changed_at < d.day + INTERVAL 1 DAY), 'New') AS status
  FROM days d JOIN alerts a ON a.created_at < d.day + INTERVAL 1 DAY
)
SELECT day AS backlog_date, alert_source,
       count(*) FILTER (WHERE status <> 'Closed') AS open_alerts,
       count(*) FILTER (WHERE status = 'Escalated') AS escalated_alerts,
       avg(epoch_us(day + INTERVAL 1 DAY - created_at) / 3.6e9) FILTER (WHERE status <> 'Closed') AS mean_age_hours
FROM states GROUP BY day, alert_source
