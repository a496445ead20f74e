"""Feed readers, table storage and file system utilities."""
