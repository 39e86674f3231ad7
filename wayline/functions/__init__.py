"""Column-level functions: code tables, text, time and geodesy helpers."""
