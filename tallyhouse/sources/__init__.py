"""Data sources and sinks: exports, output datasets and stored tables."""
