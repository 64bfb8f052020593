-- Audit rows of the two lanes: every record in, every kept record out.
WITH a AS (SELECT DISTINCT * FROM input_a), b AS (SELECT DISTINCT * FROM input_b)
SELECT 'Incoming streamA' AS stage, partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms FROM a
UNION ALL
SELECT 'Processed streamA', partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')), epoch_us(ts) // 1000 FROM a
WHERE value IS NOT NULL AND contains(value, '1')
UNION ALL
SELECT 'Incoming streamB', partition, "offset", key, value, epoch_us(ts) // 1000 FROM b
UNION ALL
SELECT 'Processed streamB', partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')), epoch_us(ts) // 1000 FROM b
WHERE value IS NOT NULL AND contains(value, '1')
