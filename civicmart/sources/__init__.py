"""Data sources and sinks: input tables, lake layers and stored tables."""
