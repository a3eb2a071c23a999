SELECT symbol, window_start, close,
       list_reduce(closes, lambda average, next: average + (next - average) * 2 / 13) AS ema_12,
       list_reduce(closes, lambda average, next: average + (next - average) * 2 / 27) AS ema_26,
       CASE WHEN ema_12 / ema_26 > 1.0001 THEN 1 WHEN ema_12 / ema_26 < 0.9999 THEN -1 ELSE 0 END AS trend
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY window_start) AS closes FROM priced_minutes)
