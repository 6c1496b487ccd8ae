"""The streaming jobs, replayed over stored tables."""
