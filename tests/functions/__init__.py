"""Tests for ``stockpot.functions``."""
