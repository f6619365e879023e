-- An expression: the ISO 8601 value of `text` as a UTC timestamp, null if it is unreadable.
CASE
    WHEN starts_with(text, '0000') THEN NULL
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ)))
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
        THEN try_cast(text AS TIMESTAMP)
END
