"""Reading, typing, loading and publishing the venue's tables."""
