"""Column expressions: text parsing, calendar parts, labels and clipping."""
