"""Data sources and sinks: table directories, stores, topics and report files."""
