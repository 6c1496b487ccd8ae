"""Recommender model training and inference."""
