"""Data sources and sinks: files, the table store, Kafka topics and relational databases."""
