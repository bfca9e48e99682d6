-- One row per area of the first item of every successful two-hour forecast poll,
-- with its postal district, rain flag and local update time.
WITH polls AS (
    SELECT DISTINCT ON (poll_id) * FROM forecast_polls
),
items AS (
    SELECT poll_id, fetched_at, data.items[1] AS item
    FROM polls
    WHERE code = 0 AND data IS NOT NULL AND len(data.items) > 0 AND data.items[1] IS NOT NULL
),
flat AS (
    SELECT poll_id, fetched_at, item.update_timestamp AS ts,
           unnest(item.forecasts) AS f,
           unnest(range(len(item.forecasts))) AS forecast_pos
    FROM items
),
parsed AS (
    SELECT *,
           regexp_extract(ts, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$', 1) AS sfx
    FROM flat
),
districts AS (
    SELECT pattern, arg_min(value, priority) AS value, min(priority) AS priority
    FROM lookup_rules WHERE rule_set = 'area_district' GROUP BY pattern
)
SELECT poll_id,
       CAST(forecast_pos AS INTEGER) AS forecast_pos,
       f.area AS area_name,
       CASE WHEN f.area IS NULL THEN NULL
            WHEN f.area = '' THEN 'Unknown'
            ELSE coalesce((SELECT d.value FROM districts d WHERE contains(lower(f.area), lower(d.pattern))
                           ORDER BY d.priority LIMIT 1), 'D01') END AS postal_prefix,
       f.forecast AS forecast_text,
       coalesce(EXISTS (SELECT 1 FROM lookup_rules r WHERE r.rule_set = 'rain_phrase'
                        AND contains(lower(f.forecast), lower(r.pattern))), false)
           AND f.forecast IS NOT NULL AS will_rain,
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
           fetched_at) AS updated_at
FROM parsed
