WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY click_day ORDER BY click_count DESC, movie_id)::INT AS place
    FROM (
        SELECT click_time::DATE AS click_day, movie_id, count(*) AS click_count
        FROM $clicks GROUP BY ALL
    )
)
SELECT t.click_day, t.place, t.movie_id, c.title, t.click_count, y.place AS previous_place
FROM placed t
LEFT JOIN placed y ON y.movie_id = t.movie_id AND y.click_day = t.click_day - 1
LEFT JOIN $catalog c ON c.movie_id = t.movie_id
WHERE t.place <= 10
