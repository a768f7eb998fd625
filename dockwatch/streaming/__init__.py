"""Structured Streaming: sinks, stateful operators and the live job."""
