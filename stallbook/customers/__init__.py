"""Customer analytics: cohorts, buying patterns, segments, repeat purchases and recommendations."""
