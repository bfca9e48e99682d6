-- Forecast rows that break the forecast table's constraints, with every violation.
WITH polls AS (
    SELECT DISTINCT ON (poll_id) * FROM forecast_polls
),
flat AS (
    SELECT poll_id, unnest(data.items[1].forecasts) AS f,
           unnest(range(len(data.items[1].forecasts))) AS pos
    FROM polls
    WHERE code = 0 AND data IS NOT NULL AND len(data.items) > 0 AND data.items[1] IS NOT NULL
),
districts AS (
    SELECT pattern, arg_min(value, priority) AS value, min(priority) AS priority
    FROM lookup_rules WHERE rule_set = 'area_district' GROUP BY pattern
),
checked AS (
    SELECT poll_id, CAST(pos AS INTEGER) AS forecast_pos, f.area AS area_name,
           list_filter([
               CASE WHEN f.area IS NULL OR f.area = '' THEN 'area_name_null' END,
               CASE WHEN length(f.area) > 100 THEN 'area_name_too_long' END,
               CASE WHEN f.forecast IS NULL THEN 'forecast_text_null' END,
               CASE WHEN length(f.forecast) > 100 THEN 'forecast_text_too_long' END,
               CASE WHEN length(CASE WHEN f.area IS NULL THEN NULL WHEN f.area = '' THEN 'Unknown'
                         ELSE coalesce((SELECT d.value FROM districts d WHERE contains(lower(f.area), lower(d.pattern))
                                        ORDER BY d.priority LIMIT 1), 'D01') END) > 10
                    THEN 'postal_prefix_too_long' END
           ], lambda x: x IS NOT NULL) AS violations
    FROM flat
)
SELECT * FROM checked WHERE len(violations) > 0
