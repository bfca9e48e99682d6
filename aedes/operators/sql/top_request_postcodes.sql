-- The twenty postal codes with the most valid requests and their share of all valid requests.
WITH v AS (
    SELECT DISTINCT request_id,
           regexp_replace(postal_code, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS postal_code
    FROM requests
),
valid AS (SELECT * FROM v WHERE regexp_full_match(postal_code, '[0-9]{6}')),
counts AS (SELECT postal_code, count(*) AS requests FROM valid GROUP BY postal_code)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, postal_code) AS INTEGER) AS rank,
       postal_code,
       requests,
       requests / (SELECT count(*) FROM valid)::DOUBLE AS share
FROM counts
ORDER BY requests DESC, postal_code
LIMIT 20
