"""Data sources and sinks: staging, delivered files, the source system and the warehouse."""
