-- Table D as of 2024-03-15T00:00:00Z: latest version by (ts, offset, partition) not after it.
SELECT key, value, ts_ms, "offset" FROM (
  SELECT key, value, epoch_us(ts) // 1000 AS ts_ms, "offset",
         row_number() OVER (PARTITION BY key ORDER BY ts DESC, "offset" DESC, partition DESC) AS rn
  FROM input_d WHERE key IS NOT NULL AND epoch_us(ts) // 1000 <= 1710460800000)
WHERE rn = 1 AND value IS NOT NULL
