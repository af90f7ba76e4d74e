"""Tests for ``stockpot.sources``."""
