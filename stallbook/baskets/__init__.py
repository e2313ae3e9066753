"""Market basket analysis. All counts are exact, and no basket is skipped or truncated."""
