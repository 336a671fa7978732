"""Batch jobs that move data through the bronze, silver, gold and serving layers."""
