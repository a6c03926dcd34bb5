"""Data sources and sinks: input tables, message topics and stored results."""
