-- Every message with its movie id and click time (in UTC), null where unusable.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM click_messages),
objects AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document FROM texts
),
fields AS (
    SELECT *,
        json_extract_string(document, '/movieId') AS id,
        regexp_extract(
            json_extract_string(document, '/timestamp'),
            '\A(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?\z',
            ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        ) AS t
    FROM objects
)
SELECT partition_id, msg_offset, payload, document IS NOT NULL AS is_object,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    CASE WHEN regexp_full_match(id, '[+-]?\d+') THEN try_cast(id AS BIGINT) END AS movie_id,
    try_cast(t.day AS DATE)::TIMESTAMP
        + to_hours(('0' || t.h)::INT - (t.sign || '0' || t.zone_h)::INT)
        + to_minutes(('0' || t.m)::INT - (t.sign || '0' || t.zone_m)::INT)
        + to_microseconds(('0' || t.s)::BIGINT * 1000000 + rpad(t.fraction, 6, '0')::BIGINT)
        AS click_time
FROM fields
