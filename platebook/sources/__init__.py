"""Data sources and sinks: the warehouse directory, files and relational databases."""
