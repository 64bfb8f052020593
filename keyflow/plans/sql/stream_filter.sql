-- Records of stream A whose value contains '1'.
SELECT partition, "offset", key, value, epoch_us(ts) // 1000 AS ts_ms
FROM (SELECT DISTINCT * FROM input_a)
WHERE value IS NOT NULL AND contains(value, '1')
