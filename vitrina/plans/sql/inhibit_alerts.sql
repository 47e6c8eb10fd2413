-- Distinct notifications, warnings dropped while a critical one with the same
-- ts, alertname, cluster and service (null-safe) is firing.
WITH n AS (
  SELECT alert_id, ts, alertname, severity, labels['cluster'] AS cluster, labels['service'] AS service
  FROM alert_notifications QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts) = 1
)
SELECT w.* FROM n w
WHERE NOT (w.severity IS NOT DISTINCT FROM 'warning' AND EXISTS (
  SELECT 1 FROM n c
  WHERE c.severity = 'critical' AND c.ts = w.ts AND c.alertname = w.alertname
    AND c.cluster IS NOT DISTINCT FROM w.cluster AND c.service IS NOT DISTINCT FROM w.service))
