-- Trimmed UTF-16 length of each record of stream E.
SELECT partition, "offset", key, CAST(coalesce(length(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0) AS INTEGER) AS n
FROM (SELECT DISTINCT * FROM input_e)
