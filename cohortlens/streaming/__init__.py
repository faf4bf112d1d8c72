"""Structured Streaming jobs over the visits topic.

Messages arrive in the record layout of a message-bus topic (key, value,
topic, partition, offset, timestamp).  :mod:`.topic` opens the stream from a
Kafka topic or from landed record files, :mod:`.decode` splits it into decoded
visits and quarantined messages, and :mod:`.jobs` runs the scoring, profile,
domain-count and landing jobs with checkpoints so a restart neither loses nor
repeats output.
"""
