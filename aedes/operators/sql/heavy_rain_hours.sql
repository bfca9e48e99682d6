-- Readings, heavy-rain readings and the largest reading per area and clock hour of the real-time
-- table left by applying every accepted live rainfall poll in (fetched_at, poll_id) order.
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
           regexp_extract(ts, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', 1) AS sfx,
           coalesce(p.value, 0.0) AS v
    FROM points
),
rows AS (
    SELECT poll_id, fetched_at, reading_pos, point_pos, v,
           CASE WHEN len(hits) = 0 THEN 'Unknown Area' ELSE hits[len(hits)].name END AS area_name,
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
    FROM named
),
rejected AS (
    SELECT DISTINCT poll_id FROM rows
    WHERE area_name IS NULL OR length(area_name) > 100 OR abs(round(v, 2)) >= 1000
),
final AS (
    SELECT area_name, recorded_at,
           arg_max(v, (fetched_at, poll_id, reading_pos, point_pos)) AS v
    FROM rows WHERE poll_id NOT IN (SELECT poll_id FROM rejected)
    GROUP BY area_name, recorded_at
),
districts AS (
    SELECT pattern, arg_min(value, priority) AS value, min(priority) AS priority
    FROM lookup_rules WHERE rule_set = 'area_district' GROUP BY pattern
)
SELECT area_name,
       CASE WHEN area_name = '' THEN 'Unknown'
            ELSE coalesce((SELECT d.value FROM districts d WHERE contains(lower(area_name), lower(d.pattern))
                           ORDER BY d.priority LIMIT 1), 'D01') END AS postal_prefix,
       date_trunc('hour', recorded_at) AS hour_start,
       count(*) AS readings,
       count(*) FILTER (WHERE v >= 10.0) AS heavy_readings,
       CAST(max(round(v, 2)) AS DECIMAL(5, 2)) AS max_reading
FROM final
GROUP BY ALL
