-- Zones monitored, zones expecting rain and a status, over the forecast table left by
-- applying every accepted poll in (fetched_at, poll_id, position) order.
WITH polls AS (
    SELECT DISTINCT ON (poll_id) * FROM forecast_polls
),
flat AS (
    SELECT poll_id, fetched_at, unnest(data.items[1].forecasts) AS f,
           unnest(range(len(data.items[1].forecasts))) AS pos
    FROM polls
    WHERE code = 0 AND data IS NOT NULL AND len(data.items) > 0 AND data.items[1] IS NOT NULL
),
rejected AS (
    SELECT DISTINCT poll_id FROM flat
    WHERE f.area IS NULL OR f.area = '' OR length(f.area) > 100 OR f.forecast IS NULL OR length(f.forecast) > 100
),
final AS (
    SELECT f.area AS area_name,
           arg_max(f.forecast, (fetched_at, poll_id, pos)) AS forecast_text
    FROM flat WHERE poll_id NOT IN (SELECT poll_id FROM rejected)
    GROUP BY f.area
),
flags AS (
    SELECT area_name,
           EXISTS (SELECT 1 FROM lookup_rules r WHERE r.rule_set = 'rain_phrase'
                   AND contains(lower(forecast_text), lower(r.pattern))) AS will_rain
    FROM final
)
SELECT count(*) AS zones,
       count(*) FILTER (WHERE will_rain) AS rain_zones,
       CASE WHEN count(*) FILTER (WHERE will_rain) > 0 THEN 'warning'
            WHEN count(*) > 0 THEN 'clear' ELSE 'unavailable' END AS status
FROM flags
