-- Every record with a value, as published to its topic.
SELECT topic, value FROM topic_records WHERE value IS NOT NULL
