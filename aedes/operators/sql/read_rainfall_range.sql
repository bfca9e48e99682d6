-- Successful per-date rainfall pages requested between 2026-07-02 and 2026-08-31.
SELECT DISTINCT payload_id, requested_date, page, fetched_at,
       CAST(len(data.stations) AS INTEGER) AS n_stations,
       CAST(len(data.readings) AS INTEGER) AS n_readings
FROM rain_days
WHERE code = 0 AND data IS NOT NULL
  AND requested_date BETWEEN DATE '2026-07-02' AND DATE '2026-08-31'
