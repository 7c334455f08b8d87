"""Column expressions shared by the operators: text, JSON, time, URLs and movie scores."""
