-- The alerts of every series at each threshold from 0.2 to 0.5.
SELECT * FROM (
    SELECT *, CAST(round_even(CAST(CAST(delta AS VARCHAR) AS DECIMAL(30, 20)), 3) AS DOUBLE) AS change, unnest([
        if(delta > 0, 'POSITIVE SPIKE', 'NEGATIVE SPIKE'), if(sign(delta) = -sign(prev_delta), 'TREND SHIFT', NULL)
    ]) AS alert_type
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS threshold_tenths FROM sentiment_weeks)
    WHERE abs(delta) >= threshold_tenths / 10
)
WHERE alert_type IS NOT NULL
