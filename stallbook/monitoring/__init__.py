"""Reports on the index statistics and session samples collected from the shop databases."""
