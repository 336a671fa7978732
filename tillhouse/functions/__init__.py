"""Column expressions for raw text parsing, exact monetary arithmetic and calendar months."""
