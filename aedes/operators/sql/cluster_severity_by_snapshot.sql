-- Clusters and cases per severity grade in every weekly snapshot; the case count is the first
-- non-empty, non-zero of CASE_SIZE, case_size, NO_OF_CASES (fractions truncated, other text 0).
WITH f AS (
    SELECT DISTINCT ON (snapshot_file, feature_pos) * FROM cluster_features
),
chosen AS (
    SELECT CAST(regexp_extract(snapshot_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS snapshot_date,
           coalesce(
               CASE WHEN properties['CASE_SIZE'] <> '' AND coalesce(try_cast(properties['CASE_SIZE'] AS DOUBLE) <> 0, true)
                    THEN properties['CASE_SIZE'] END,
               CASE WHEN properties['case_size'] <> '' AND coalesce(try_cast(properties['case_size'] AS DOUBLE) <> 0, true)
                    THEN properties['case_size'] END,
               CASE WHEN properties['NO_OF_CASES'] <> '' AND coalesce(try_cast(properties['NO_OF_CASES'] AS DOUBLE) <> 0, true)
                    THEN properties['NO_OF_CASES'] END
           ) AS v
    FROM f
),
cases AS (
    SELECT snapshot_date,
           coalesce(
               CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(v) AS INTEGER) END,
               try_cast(trunc(try_cast(v AS DOUBLE)) AS INTEGER),
               0) AS case_size
    FROM chosen
)
SELECT snapshot_date,
       CASE WHEN case_size >= 10 THEN 'High' WHEN case_size >= 5 THEN 'Medium' ELSE 'Low' END AS severity,
       count(*) AS clusters,
       CAST(sum(case_size) AS BIGINT) AS cases
FROM cases
GROUP BY ALL
