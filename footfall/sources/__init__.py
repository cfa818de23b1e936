"""Data sources and sinks: stored tables, topics, folders and the console."""
