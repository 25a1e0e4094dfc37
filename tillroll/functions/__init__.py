"""Column expressions: text splitting, dates, exact money arithmetic and log parsing."""
