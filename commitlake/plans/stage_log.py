"""Logging of job start and end, in the format parsed by ``operators.logs.extract_stage_runs``."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from commitlake.operators.logs import STAGE_START_PREFIX, STAGE_SUCCESS_MARKER

log = logging.getLogger("commitlake")


@contextmanager
def stage(title: str) -> Iterator[None]:
    """Log the start of the wrapped block and its success or failure. Also works as a decorator."""
    log.info("%s%s", STAGE_START_PREFIX, title)
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", title, error)
        raise
    log.info("%s %s", title, STAGE_SUCCESS_MARKER)
