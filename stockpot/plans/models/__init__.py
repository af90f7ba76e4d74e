"""Models trained on the archive: cooking time, difficulty, difficulty bands and recipe families."""
