"""Column expressions for index scales, time formatting, numeric handling and string parsing."""
