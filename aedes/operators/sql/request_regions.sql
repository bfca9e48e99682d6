-- Sector and region of every valid request; sectors without a rule are Central Area.
WITH v AS (
    SELECT DISTINCT request_id,
           regexp_replace(postal_code, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS postal_code
    FROM requests
),
sectors AS (
    SELECT pattern, arg_min(value, priority) AS region
    FROM lookup_rules WHERE rule_set = 'postal_sector' GROUP BY pattern
)
SELECT v.request_id,
       substr(v.postal_code, 1, 2) AS sector,
       coalesce(s.region, 'Central Area') AS region
FROM v LEFT JOIN sectors s ON s.pattern = substr(v.postal_code, 1, 2)
WHERE regexp_full_match(v.postal_code, '[0-9]{6}')
