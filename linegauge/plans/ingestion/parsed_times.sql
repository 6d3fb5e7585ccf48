-- Each row of `records` with its `time_text` read as `parsed_time` in UTC, or null if it is unreadable.
SELECT * EXCLUDE (time_text, part),
       try_cast(part.day || ' ' || if(part.clock = '', '00:00:00', part.clock) AS TIMESTAMP)
           - to_minutes(if(part.sign = '-', -1, 1)
                        * coalesce(60 * try_cast(part.hours AS INT) + try_cast(part.minutes AS INT), 0))
           AS parsed_time
FROM (
    SELECT *, regexp_extract(
        time_text,
        '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?)? *$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM records
)
