"""Data sources and sinks: the message broker, the lake, extracts and shared scratch storage."""
