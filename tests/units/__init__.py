"""Unit tests for the functions, operators and tables used by the jobs."""
