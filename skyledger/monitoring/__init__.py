"""A schemaless copy of the topic, stored as a document index and an ordered list."""
