-- Per routing region: the smallest forecast area whose name contains it (ignoring case)
-- in the final forecast table, and that area's rain flag.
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
),
regions AS (
    SELECT DISTINCT value AS region FROM lookup_rules WHERE rule_set = 'postal_sector'
),
matches AS (
    SELECT g.region, arg_min(fl.area_name, fl.area_name) AS matched_area, arg_min(fl.will_rain, fl.area_name) AS will_rain
    FROM regions g JOIN flags fl ON contains(lower(fl.area_name), lower(g.region))
    GROUP BY g.region
)
SELECT g.region, m.matched_area, coalesce(m.will_rain, false) AS will_rain
FROM regions g LEFT JOIN matches m ON m.region = g.region
