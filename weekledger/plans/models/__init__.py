"""Prediction, clustering and scoring jobs that fit models on the fact table."""
