"""Record and schema sources: files, Kafka frames, a schema registry, and inline schemas."""
