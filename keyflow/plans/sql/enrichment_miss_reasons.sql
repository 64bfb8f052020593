-- Why each correlated pair was or was not enriched with table C's value.
WITH a AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_a
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     b AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     pairs AS (
       SELECT a.partition AS a_partition, a."offset" AS a_offset, b.partition AS b_partition,
              b."offset" AS b_offset, a.key, greatest(a.t, b.t) AS ts_ms
       FROM a JOIN b ON a.key = b.key AND abs(a.t - b.t) <= 3600000),
     c_versions AS (
       SELECT key, value, epoch_us(ts) // 1000 AS t, true AS found FROM input_c WHERE key IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
     c_keys AS (SELECT DISTINCT key FROM input_c WHERE key IS NOT NULL)
SELECT p.a_partition, p.a_offset, p.b_partition, p.b_offset, p.key, p.ts_ms,
       CASE WHEN c.found AND c.value IS NULL THEN 'deleted'
            WHEN c.found AND contains(c.value, '1') THEN 'enriched'
            WHEN c.found THEN 'filtered'
            WHEN k.key IS NOT NULL THEN 'written_later'
            ELSE 'absent' END AS reason
FROM pairs p
ASOF LEFT JOIN c_versions c ON p.key = c.key AND p.ts_ms >= c.t
LEFT JOIN c_keys k ON p.key = k.key
