-- Every record of stream B, value upper-cased by full case mapping.
SELECT partition, "offset", key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_b)
