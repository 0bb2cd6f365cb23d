"""Data sources and sinks: input datasets, topics, tables and export targets."""
