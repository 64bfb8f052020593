-- Table C's changelog: one row per distinct record with a key.
SELECT partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_c) WHERE key IS NOT NULL
