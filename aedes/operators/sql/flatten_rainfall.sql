-- One row per reading point of every successful live rainfall poll, named by the poll's own
-- station list (last match wins), with district, reading, heavy-rain flag and local time.
WITH polls AS (
    SELECT DISTINCT ON (poll_id) * FROM rain_polls
),
readings AS (
    SELECT poll_id, fetched_at, data.stations AS stations,
           unnest(data.readings) AS r, unnest(range(len(data.readings))) AS reading_pos
    FROM polls WHERE code = 0 AND data IS NOT NULL
),
points AS (
    SELECT poll_id, fetched_at, stations, reading_pos, r.timestamp AS ts,
           unnest(r.data) AS p, unnest(range(len(r.data))) AS point_pos
    FROM readings
),
named AS (
    SELECT *,
           list_filter(stations, lambda s: s.id = p.stationId) AS hits,
           regexp_extract(ts, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', 1) AS sfx
    FROM points
),
areas AS (
    SELECT *, CASE WHEN len(hits) = 0 THEN 'Unknown Area' ELSE hits[len(hits)].name END AS area_name
    FROM named
),
districts AS (
    SELECT pattern, arg_min(value, priority) AS value, min(priority) AS priority
    FROM lookup_rules WHERE rule_set = 'area_district' GROUP BY pattern
)
SELECT poll_id,
       CAST(reading_pos AS INTEGER) AS reading_pos,
       CAST(point_pos AS INTEGER) AS point_pos,
       p.stationId AS station_id,
       area_name,
       CASE WHEN area_name IS NULL THEN NULL
            WHEN area_name = '' THEN 'Unknown'
            ELSE coalesce((SELECT d.value FROM districts d WHERE contains(lower(area_name), lower(d.pattern))
                           ORDER BY d.priority LIMIT 1), 'D01') END AS postal_prefix,
       coalesce(p.value, 0.0) AS reading_value,
       coalesce(p.value, 0.0) >= 10.0 AS is_heavy_rain,
       coalesce(
           CASE WHEN regexp_full_match(regexp_replace(ts, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)?')
                THEN try_cast(replace(regexp_replace(ts, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' ') AS TIMESTAMP)
                     + to_minutes(CASE WHEN sfx = '' THEN 0
                                       WHEN sfx IN ('Z', 'z') THEN 480
                                       ELSE 480 - (CASE WHEN sfx[1] = '-' THEN -1 ELSE 1 END)
                                                  * (CAST(substr(replace(sfx, ':', ''), 2, 2) AS INTEGER) * 60
                                                     + coalesce(try_cast(nullif(substr(replace(sfx, ':', ''), 4, 2), '') AS INTEGER), 0))
                                  END)
           END,
           fetched_at) AS recorded_at
FROM areas
