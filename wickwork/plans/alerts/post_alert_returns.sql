SELECT alert.symbol, alert.window_start, horizon_minutes, alert.close, later.close AS later_price,
       later.last_time AS later_time, (later.close - alert.close) / alert.close * 100 AS return_pct
FROM (SELECT *, unnest([1, 5, 30]) AS horizon_minutes FROM priced_minutes WHERE spread_pct > 3) alert
ASOF JOIN priced_minutes later
  ON later.symbol = alert.symbol AND later.last_time < alert.window_start + to_minutes(horizon_minutes + 1)
