-- Postal district of every area name in the rainfall and forecast payloads, by ordered keyword rules.
WITH names AS (
    SELECT s.name AS area_name FROM (SELECT unnest(data.stations) AS s FROM rain_polls)
    UNION SELECT s.area FROM (SELECT unnest(data.stations) AS s FROM rain_polls)
    UNION SELECT s.name FROM (SELECT unnest(data.stations) AS s FROM rain_days)
    UNION SELECT s.area FROM (SELECT unnest(data.stations) AS s FROM rain_days)
    UNION SELECT f.area FROM (SELECT unnest(i.forecasts) AS f FROM (SELECT unnest(data.items) AS i FROM forecast_polls))
    UNION SELECT 'Unknown Area'
),
rules AS (
    SELECT pattern, arg_min(value, priority) AS value, min(priority) AS priority
    FROM lookup_rules WHERE rule_set = 'area_district' GROUP BY pattern
)
SELECT n.area_name,
       CASE WHEN n.area_name = '' THEN 'Unknown'
            ELSE coalesce((SELECT r.value FROM rules r
                           WHERE contains(lower(n.area_name), lower(r.pattern))
                           ORDER BY r.priority LIMIT 1), 'D01') END AS postal_prefix
FROM names n
WHERE n.area_name IS NOT NULL
