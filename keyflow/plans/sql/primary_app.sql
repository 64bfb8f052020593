-- The three output topics of the primary application.
WITH a AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_a
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     b AS (SELECT DISTINCT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS t FROM input_b
           WHERE key IS NOT NULL AND value IS NOT NULL AND contains(value, '1')),
     pairs AS (
       SELECT a.key, a.value || b.value AS value, greatest(a.t, b.t) AS ts_ms
       FROM a JOIN b ON a.key = b.key AND abs(a.t - b.t) <= 3600000),
     c_versions AS (
       SELECT key, CASE WHEN value IS NOT NULL AND contains(value, '1') THEN upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) END AS value,
              epoch_us(ts) // 1000 AS t
       FROM input_c WHERE key IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, partition DESC) = 1),
     out_a AS (
       SELECT p.key, p.value || c.value AS value, p.ts_ms
       FROM pairs p ASOF JOIN c_versions c ON p.key = c.key AND p.ts_ms >= c.t
       WHERE c.value IS NOT NULL),
     out_b AS (
       SELECT key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS ts_ms
       FROM (SELECT DISTINCT * FROM input_d) WHERE key IS NOT NULL),
     e AS (
       SELECT partition, "offset", key, epoch_us(ts) // 1000 AS t, coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0) AS n
       FROM (SELECT DISTINCT * FROM input_e) WHERE key IS NOT NULL),
     out_c AS (
       SELECT key, CAST((sum(n) OVER w + 2147483648) % 4294967296 - 2147483648 AS VARCHAR) AS value,
              max(t) OVER w AS ts_ms
       FROM e
       WINDOW w AS (PARTITION BY key ORDER BY "offset", partition ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     outputs AS (
       SELECT 'output-a' AS topic, key, value, ts_ms FROM out_a
       UNION ALL SELECT 'output-b', key, value, ts_ms FROM out_b
       UNION ALL SELECT 'output-c', key, value, ts_ms FROM out_c)
SELECT topic, key, value, ts_ms FROM outputs
