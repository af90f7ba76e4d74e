"""Tests for ``stockpot.streaming``."""
