"""Job metrics reporting. Each job passes a stage name and its metrics to a reporter callback."""

import logging
from collections.abc import Callable, Mapping

Metrics = Mapping[str, float | None]
Reporter = Callable[[str, Metrics], None]

logger = logging.getLogger("growthflow")


def log_report(stage: str, metrics: Metrics) -> None:
    """Log a stage's metrics as one line to the ``growthflow`` logger (the default reporter)."""
    logger.info(
        "%s: %s", stage, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
