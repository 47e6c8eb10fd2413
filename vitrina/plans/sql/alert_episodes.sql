-- Firing episodes per alert: consecutive notifications at most 60 s apart.
WITH n AS (
  SELECT * FROM alert_notifications QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ts) = 1
), f AS (
  SELECT *, array_to_string(list_sort(list_transform(map_entries(labels), lambda e: e.key || '=' || e.value)), ',') AS fingerprint
  FROM n
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 60000000 THEN 1 ELSE 0 END AS new
  FROM f WINDOW w AS (PARTITION BY alertname, fingerprint ORDER BY ts)
), e AS (
  SELECT *, sum(new) OVER (PARTITION BY alertname, fingerprint ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM g
)
SELECT fingerprint, alertname, max(severity) AS severity, min(active_since) AS started,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS notifications
FROM e
GROUP BY fingerprint, alertname, episode
