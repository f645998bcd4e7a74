"""Column expressions for dirty retail data. All are built-ins, and none raises on a bad value."""
