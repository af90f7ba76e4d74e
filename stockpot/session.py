"""Session helpers. The library uses the caller's SparkSession and restores any config it overrides."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONFIG_LOCK = threading.RLock()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: int | bool | None
) -> Iterator[None]:
    """Override a Spark config while starting an operation that clones the session. No-op if ``value`` is None."""
    if value is None:
        yield
        return
    with _CONFIG_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
