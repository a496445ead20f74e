"""Ratings and models trained on the feeds."""
