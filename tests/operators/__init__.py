"""Tests for ``stockpot.operators``."""
