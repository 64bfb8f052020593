-- Current contents of the filtered, upper-cased table C.
SELECT key, upper(replace(replace(replace(replace(replace(replace(replace(replace(value, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')) AS value, ts_ms, "offset" FROM (
  SELECT key, value, epoch_us(ts) // 1000 AS ts_ms, "offset",
         row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM input_c WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL AND contains(value, '1')
