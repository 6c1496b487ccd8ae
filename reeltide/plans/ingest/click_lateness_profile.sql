WITH hours AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
        list_sort(list((epoch_us(arrived_at) - epoch_us(click_time)) / 1e6)) AS delays
    FROM $clicks GROUP BY ALL
)
SELECT hour_start, len(delays) AS click_count,
    len([d FOR d IN delays IF d < 0]) AS early_count,
    len([d FOR d IN delays IF d > 5]) AS late_count,
    delays[(len(delays) + 1) // 2] AS median_delay,
    delays[(len(delays) * 99 + 99) // 100] AS p99_delay,
    delays[-1] AS max_delay
FROM hours
