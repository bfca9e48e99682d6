-- First road of every cluster locality: bracketed spans removed, the text before the first '/'
-- and then before the first ',', without surrounding white space.
WITH f AS (
    SELECT DISTINCT ON (snapshot_file, feature_pos) * FROM cluster_features
),
loc AS (
    SELECT snapshot_file, feature_pos,
           coalesce(nullif(properties['LOCALITY'], ''), nullif(properties['name'], ''), nullif(properties['NAME'], ''), '') AS locality
    FROM f
)
SELECT snapshot_file, feature_pos,
       regexp_replace(
           split_part(split_part(regexp_replace(locality, '\([^)]*\)', '', 'g'), '/', 1), ',', 1),
           '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$',
           '', 'g') AS search_text
FROM loc
