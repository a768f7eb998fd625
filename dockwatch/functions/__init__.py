"""Column expressions that use only built-in Spark functions and work in both batch and streaming queries."""
