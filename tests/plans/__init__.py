"""Tests for ``stockpot.plans``."""
