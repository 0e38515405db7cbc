"""I/O for input tables, crash-safe output tables, JSON array files and scratch space."""
