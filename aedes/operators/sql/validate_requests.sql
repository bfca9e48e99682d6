-- Trimmed postal code and six-ASCII-digit validity, one row per distinct request.
SELECT request_id,
       postal_code,
       coalesce(regexp_full_match(postal_code, '[0-9]{6}'), false) AS is_valid
FROM (
    SELECT DISTINCT request_id,
           regexp_replace(postal_code, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS postal_code
    FROM requests
) r
