"""Race and runner features. Each feature group runs as a standalone job and is reused in the wide tables."""
