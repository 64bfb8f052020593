-- Table C's changelog after the 'contains 1' table filter and upper-casing.
SELECT partition, "offset", key,
       CASE WHEN value IS NOT NULL AND contains(value, '1') THEN upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) END AS value,
       epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_c) WHERE key IS NOT NULL
