"""Readers and writers for delivered files, CSV, JSON Lines, stored tables and scratch space."""
