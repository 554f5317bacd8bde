"""Column expressions shared by the operators: byte codecs, text, time and code tables."""
