"""Structured Streaming: topic and frame sources, stateful fuel rule, exactly-once alert sinks."""
