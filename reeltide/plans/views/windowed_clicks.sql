-- Each click twice, once for each ten-second window that holds it.
SELECT *, window_start + INTERVAL 10 SECOND AS window_end
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 SECOND, click_time) - to_seconds(unnest([0, 5])) AS window_start
    FROM $clicks
)
