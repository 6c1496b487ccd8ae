"""Exploratory analysis of the ratings."""
