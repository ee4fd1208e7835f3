"""Readers and writers: operational tables, file exports, stored output, databases and Kafka."""
