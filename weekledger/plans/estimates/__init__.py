"""Approximate metrics that trade accuracy for speed, and estimates with error bounds."""
