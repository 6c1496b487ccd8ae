"""Scoring runs and the recommendation store."""
