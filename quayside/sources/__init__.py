"""Sources for messages, queue settings and schemas."""
