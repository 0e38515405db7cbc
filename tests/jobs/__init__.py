"""End-to-end job tests covering results, written output and restart behavior."""
