-- Topic records whose value was sent more than once.
SELECT
    topic,
    value,
    CAST(count(*) AS BIGINT) AS n_copies,
    arg_min("partition", ("partition", "offset")) AS first_partition,
    arg_min("offset", ("partition", "offset")) AS first_offset,
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen
FROM topic_records
WHERE value IS NOT NULL
GROUP BY topic, value
HAVING count(*) > 1
