-- Stream A reduced to each key's latest non-null value by log position.
SELECT key, arg_max(value, ("offset", partition)) AS value, max(epoch_us(ts) // 1000) AS ts_ms, max("offset") AS "offset"
FROM input_a WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key
