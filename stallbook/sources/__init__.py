"""Table definitions, source readers and storage."""
