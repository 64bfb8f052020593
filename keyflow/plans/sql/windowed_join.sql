-- A and B records of one key at most an hour apart, values concatenated.
WITH a AS (SELECT DISTINCT partition, "offset", key, value, epoch_us(ts) // 1000 AS t FROM input_a
           WHERE key IS NOT NULL AND value IS NOT NULL),
     b AS (SELECT DISTINCT partition, "offset", key, value, epoch_us(ts) // 1000 AS t FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT a.partition AS a_partition, a."offset" AS a_offset, b.partition AS b_partition,
       b."offset" AS b_offset, a.key, a.value || b.value AS value, greatest(a.t, b.t) AS ts_ms
FROM a JOIN b ON a.key = b.key AND abs(a.t - b.t) <= 3600000
