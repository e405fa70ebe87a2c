"""Column functions for binary data, timestamps, text, Avro and JSON."""
