-- Table C's records, null keys and deletes included, after a sink round trip.
SELECT partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_c)
