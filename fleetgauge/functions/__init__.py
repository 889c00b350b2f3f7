"""Column expressions shared by the operators: time, position, search and measures."""
