"""Skew-resistant DataFrame operators that take column names as arguments."""
