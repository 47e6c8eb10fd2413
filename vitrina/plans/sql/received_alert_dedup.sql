-- One notification per alert_id; redelivered copies are identical rows.
SELECT alert_id, ts, alertname, severity, labels, active_since
FROM alert_notifications
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts) = 1
