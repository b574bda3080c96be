-- Each publication time with its UTC day and week; null if it is unreadable.
SELECT published_at, DATE '1970-01-01' + CAST(floor(epoch(instant) / 86400) AS INT) AS published_day,
       CAST(date_trunc('week', published_day) AS DATE) AS week_start
FROM (
    SELECT DISTINCT published_at, TRY_CAST(regexp_extract(
        trim(published_at, {white_space}), '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
    ) AS TIMESTAMPTZ) AS instant
    FROM flatten_news_articles
)
