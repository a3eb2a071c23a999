SELECT symbol, event_time AS last_tick_time, event_time + INTERVAL 5 MINUTE AS alert_time
FROM (SELECT DISTINCT symbol, event_time FROM messages WHERE symbol IS NOT NULL)
QUALIFY coalesce(lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) > alert_time, true)
    AND alert_time < max(event_time) OVER () - INTERVAL 10 SECOND
