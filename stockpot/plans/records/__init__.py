"""Row-level transformations that parse, clean and filter recipes."""
