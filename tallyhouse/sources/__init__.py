"""Storage I/O for archives, raw files, tables and scratch space."""
