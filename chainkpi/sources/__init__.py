"""Data sources and sinks: input files, topics and the warehouse."""
