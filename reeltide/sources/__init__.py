"""Readers and writers for CSV files, message topics, result tables and scratch space."""
