-- Stream B as records: one row per distinct record, nothing filtered.
SELECT partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_b)
