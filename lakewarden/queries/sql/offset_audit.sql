WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
        lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS next_offset,
        msg_offset - row_number() OVER (PARTITION BY topic, msg_partition, copies > 1 ORDER BY msg_offset) AS island
    FROM raw_archive
    GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, msg_offset + 1 AS first_offset, next_offset - 1 AS last_offset, 'missing' AS finding,
    next_offset - msg_offset - 1 AS affected
FROM offsets
WHERE next_offset > msg_offset + 1
UNION ALL
SELECT topic, msg_partition, min(msg_offset), max(msg_offset), 'repeated', sum(copies - 1)::BIGINT
FROM offsets
WHERE copies > 1
GROUP BY topic, msg_partition, island
