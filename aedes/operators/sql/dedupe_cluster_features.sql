-- Per snapshot file: all rows, rows distinct over every column (properties compared as sets of
-- entries), and how many a whole-row distinct drops.
WITH grouped AS (
    SELECT snapshot_file, count(*) AS n
    FROM cluster_features
    GROUP BY snapshot_file, feature_pos, type, geometry, list_sort(map_entries(properties))
)
SELECT snapshot_file,
       CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS dropped
FROM grouped
GROUP BY snapshot_file
