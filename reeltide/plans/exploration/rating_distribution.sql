WITH levels AS (
    SELECT category, round(rating * 2) / 2 AS star_level
    FROM $valid_ratings LEFT JOIN $catalog USING (movie_id)
),
counts AS (
    SELECT false AS overall, category, star_level, count(*) AS rating_count FROM levels GROUP BY ALL
    UNION ALL
    SELECT true, NULL, star_level, count(*) FROM levels GROUP BY star_level
)
SELECT *, rating_count / sum(rating_count) OVER (PARTITION BY overall, category) AS rating_share
FROM counts
