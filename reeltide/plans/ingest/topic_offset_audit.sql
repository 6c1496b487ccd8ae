WITH numbered AS (
    SELECT *, msg_offset - dense_rank() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS run
    FROM click_messages
),
runs AS (
    SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) - count(DISTINCT msg_offset) AS redelivered
    FROM numbered GROUP BY partition_id, run
)
SELECT *, coalesce(first_offset - 1 - lag(last_offset) OVER w, 0) AS lost_before
FROM runs WINDOW w AS (PARTITION BY partition_id ORDER BY first_offset)
