-- Every non-null message value of the topic as text.
SELECT decode(value) AS value FROM topic_messages WHERE value IS NOT NULL
