"""Whole jobs composed from the operators: submit, accept and export."""
