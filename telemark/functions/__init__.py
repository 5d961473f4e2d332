"""Column expressions shared by the operators: local time, sun position, formatting."""
