"""Column expressions shared by operators and trainers."""
