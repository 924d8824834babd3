"""Data sources and sinks: input tables, the landing folder and the warehouse."""
