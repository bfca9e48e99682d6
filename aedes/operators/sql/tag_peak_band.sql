-- Traffic band and factor from the minute of day of every timed request.
SELECT request_id,
       CASE WHEN m BETWEEN 450 AND 570 THEN 'morning'
            WHEN m BETWEEN 1050 AND 1200 THEN 'evening'
            ELSE 'off_peak' END AS band,
       CASE WHEN m BETWEEN 450 AND 570 THEN 1.30
            WHEN m BETWEEN 1050 AND 1200 THEN 1.35
            ELSE 1.00 END::DOUBLE AS peak_factor
FROM (
    SELECT DISTINCT request_id, hour(request_ts) * 60 + minute(request_ts) AS m
    FROM requests WHERE request_ts IS NOT NULL
) r
