-- B events enriched with table D's value as of the event's time.
WITH b AS (SELECT DISTINCT partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL),
     d AS (SELECT key, value, epoch_us(ts) // 1000 AS t FROM input_d WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1)
SELECT b.partition, b."offset", b.key, b.value || d.value AS value, b.ts_ms
FROM b ASOF JOIN d ON b.key = d.key AND b.ts_ms >= d.t
WHERE d.value IS NOT NULL
