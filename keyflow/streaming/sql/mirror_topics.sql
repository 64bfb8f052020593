-- Streams A and B copied unchanged, one row per distinct record.
SELECT 'output-a' AS topic, partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms FROM (SELECT DISTINCT * FROM input_a)
UNION ALL
SELECT 'output-b' AS topic, partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms FROM (SELECT DISTINCT * FROM input_b)
