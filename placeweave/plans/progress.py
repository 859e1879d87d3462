"""Progress logging for studies."""

import logging

logger = logging.getLogger(__name__)


def log_progress(num_completed: int, cases: int) -> None:
    logger.info("%d of %d cases recorded", num_completed, cases)
