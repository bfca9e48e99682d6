-- Typed cluster rows: locality, case count and update stamp resolved across property aliases.
WITH f AS (
    SELECT DISTINCT ON (snapshot_file, feature_pos) * FROM cluster_features
),
chosen AS (
    SELECT *,
           coalesce(
               CASE WHEN properties['CASE_SIZE'] <> '' AND coalesce(try_cast(properties['CASE_SIZE'] AS DOUBLE) <> 0, true)
                    THEN properties['CASE_SIZE'] END,
               CASE WHEN properties['case_size'] <> '' AND coalesce(try_cast(properties['case_size'] AS DOUBLE) <> 0, true)
                    THEN properties['case_size'] END,
               CASE WHEN properties['NO_OF_CASES'] <> '' AND coalesce(try_cast(properties['NO_OF_CASES'] AS DOUBLE) <> 0, true)
                    THEN properties['NO_OF_CASES'] END
           ) AS v
    FROM f
)
SELECT snapshot_file,
       feature_pos,
       CAST(regexp_extract(snapshot_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS snapshot_date,
       properties['OBJECTID'] AS object_id,
       coalesce(nullif(properties['LOCALITY'], ''), nullif(properties['name'], ''), nullif(properties['NAME'], ''), '') AS locality,
       coalesce(
           CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(v) AS INTEGER) END,
           try_cast(trunc(try_cast(v AS DOUBLE)) AS INTEGER),
           0) AS case_size,
       coalesce(nullif(properties['FMEL_UPD_D'], ''), nullif(properties['date'], ''), '') AS update_stamp,
       geometry.type AS geometry_type,
       geometry.coordinates AS coordinates
FROM chosen
