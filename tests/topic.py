"""Helpers for building small change data capture (CDC) topics in tests."""

import random

MESSAGE_SCHEMA = "entity_id BIGINT, msg_partition BIGINT, msg_offset BIGINT, msg_value STRUCT<name: STRING, tags: ARRAY<INT>>"


def topic(spark, *messages):
    """Create a DataFrame of messages from (entity_id, partition, offset, value) tuples."""
    return spark.createDataFrame(list(messages), MESSAGE_SCHEMA).coalesce(2)


def generate_random_messages(count, seed):
    """Generate messages with two hot keys, long runs of equal values, tombstones, offset gaps and ties, duplicates and null keys."""
    rng = random.Random(seed)
    values = [None, (None, None), ("a", []), ("a", [1]), ("b", [1])]
    current_values, messages = {}, []
    for i in range(count):
        entity_id = rng.choice([1, 1, 1, 2, 2, None, rng.randrange(3, 30)])
        if entity_id not in current_values or rng.random() < (
            0.05 if entity_id == 1 else 0.5
        ):
            current_values[entity_id] = rng.choice(values)
        messages.append(
            (entity_id, i % 2, i // 2 + 1000 * (i // 200), current_values[entity_id])
        )
    messages += rng.choices(messages, k=count // 10)
    rng.shuffle(messages)
    return messages
