"""Tests for the bestiary library."""
