WITH marked AS (
    SELECT movie_id, click_time, click_time > lag(click_time) OVER w + INTERVAL 10 SECOND AS opens
    FROM $clicks WINDOW w AS (PARTITION BY movie_id ORDER BY click_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY movie_id ORDER BY click_time) AS spell
    FROM marked
)
SELECT movie_id, min(click_time) AS first_click, max(click_time) AS last_click,
    count(*) AS click_count
FROM numbered GROUP BY movie_id, spell HAVING count(*) >= 5
