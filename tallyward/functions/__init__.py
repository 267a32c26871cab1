"""Column expressions shared by the operators: dates, text, measures, bands and formats."""
