"""Column expressions: parsing, calendar, distance, traffic rules and message formats."""
