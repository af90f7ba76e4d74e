"""Logging helpers for job stages."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("stockpot")


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a stage's start, end and duration. Exceptions are logged and re-raised so that the run fails."""
    start_time = time.monotonic()
    log.info("%s: started", name)
    try:
        yield
    except Exception:
        log.exception("%s: failed", name)
        raise
    log.info("%s: finished in %.1f s", name, time.monotonic() - start_time)
