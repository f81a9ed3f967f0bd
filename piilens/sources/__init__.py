"""Table sources: catalog patterns, mounted folders, sampling and cells."""
