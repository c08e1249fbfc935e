"""Data sources and sinks: tables with declared schemas, landed files and the warehouse."""
