"""Analyses of the feeds: betting returns, form, breeding, courses, markets and training."""
