"""Reconciliation checks that each layer contains exactly the output of the upstream layer."""
