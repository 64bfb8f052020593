-- The flagship dataflow: correlated pairs with table C's value as of the pair's time.
WITH a AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_a
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     b AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     pairs AS (
       SELECT a.partition AS a_partition, a."offset" AS a_offset, b.partition AS b_partition,
              b."offset" AS b_offset, a.key, a.value || b.value AS value, greatest(a.t, b.t) AS ts_ms
       FROM a JOIN b ON a.key = b.key AND abs(a.t - b.t) <= 3600000),
     c_versions AS (
       SELECT key, CASE WHEN value IS NOT NULL AND contains(value, '1') THEN upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) END AS value,
              epoch_us(ts) // 1000 AS t
       FROM input_c WHERE key IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
     enriched AS (
       SELECT p.key, p.value || c.value AS value, p.ts_ms
       FROM pairs p ASOF JOIN c_versions c ON p.key = c.key AND p.ts_ms >= c.t
       WHERE c.value IS NOT NULL)
SELECT key, value, ts_ms FROM enriched
