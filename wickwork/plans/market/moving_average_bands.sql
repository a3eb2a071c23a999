SELECT symbol, window_start, close, moving_avg,
       moving_avg + 2 * deviation AS upper_band, moving_avg - 2 * deviation AS lower_band
FROM (
    SELECT *, if(count(*) OVER recent = 20, avg(close) OVER recent, NULL) AS moving_avg,
           stddev_pop(close) OVER recent AS deviation
    FROM priced_minutes WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
)
