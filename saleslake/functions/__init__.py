"""Column expressions shared by the operators: text, numbers, dates, geography, JSON."""
