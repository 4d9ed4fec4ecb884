"""Column expressions shared by the operators: names, times and display formats."""
