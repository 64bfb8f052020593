-- Both filter-and-normalize lanes, labelled with their output topic.
SELECT 'output-a' AS topic, partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_a) WHERE value IS NOT NULL AND contains(value, '1')
UNION ALL
SELECT 'output-b' AS topic, partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_b) WHERE value IS NOT NULL AND contains(value, '1')
