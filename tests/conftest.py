"""Shared fixtures for the Spark session and test data directories."""

import pytest

from stockpot.operators import itemsets, joins, sequences
from tests.odd_rows import generate_edge_case_tables
from tests.support import get_test_data_dir, create_local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower all size thresholds so that small inputs exercise the code paths for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "DRAWN_SHARE", 1.0)
    monkeypatch.setattr(joins, "FREQUENT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "SALTS", 8)
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(itemsets, "MATRIX_CELLS", 130)
