"""Column expressions: text cleaners, folding, length categories and word lists."""
