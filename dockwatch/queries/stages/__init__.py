"""Individual job stages, runnable in isolation to trace incorrect rows to their source."""
