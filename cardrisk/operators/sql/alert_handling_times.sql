-- Alerts reviewed and closed per source, and the hours to the first review and to the lasting closure.
WITH alerts AS (
  SELECT DISTINCT * FROM fraud_alerts
), valid AS (
  SELECT DISTINCT * FROM alert_status_changes
  WHERE new_status IN ('New', 'Under Review', 'Escalated', 'Closed')
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY changed_at, change_id) AS n FROM valid
), life AS (
  SELECT alert_id,
         min(n) FILTER (WHERE new_status <> 'New') AS reviewed,
         coalesce(max(n) FILTER (WHERE new_status <> 'Closed'), 0) + 1 AS closed
  FROM numbered GROUP BY alert_id
), times AS (
  SELECT a.alert_source,
         epoch_us(r.changed_at - a.created_at) / 3.6e9 AS review_hours,
         epoch_us(c.changed_at - a.created_at) / 3.6e9 AS close_hours
  FROM alerts a
  LEFT JOIN life l ON l.alert_id = a.alert_id
  LEFT JOIN numbered r ON r.alert_id = a.alert_id AND r.n = l.reviewed
  LEFT JOIN numbered c ON c.alert_id = a.alert_id AND c.n = l.closed
)
SELECT alert_source, count(*) AS alerts, count(review_hours) AS reviewed, count(close_hours) AS closed,
       quantile_cont(review_hours, 0.5) AS median_hours_to_review,
       quantile_cont(close_hours, 0.5) AS median_hours_to_close,
       quantile_cont(close_hours, 0.9) AS p90_hours_to_close
FROM times GROUP BY alert_source
