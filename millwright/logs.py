"""Job logging, as human-readable text or as one JSON object per line for log collectors."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

log = logging.getLogger("millwright")


class JsonFormatter(logging.Formatter):
    """Formats a record as JSON with its time, level, logger, message and any extra ``fields``."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, UTC).isoformat(
                timespec="milliseconds"
            ),
            "level": record.levelname,
            "logger": record.name,
            "message": record.getMessage(),
        }
        return json.dumps(entry | getattr(record, "fields", {}), default=str)


FORMATS = {
    "text": logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s"),
    "json": JsonFormatter(),
}


def log_to_stderr(log_format: str = "text") -> None:
    """Log job progress to stderr in one of the ``FORMATS``. If logging is already configured, its handlers are used."""
    handler = logging.StreamHandler()
    handler.setFormatter(FORMATS[log_format])
    logging.basicConfig(handlers=[handler])
    log.setLevel(logging.INFO)


@contextmanager
def timed(step: str, path: str) -> Iterator[None]:
    """Log the duration of a step on the table at ``path``, and whether it succeeded."""
    start = time.monotonic()
    level, outcome = logging.ERROR, "failed"
    try:
        yield
        level, outcome = logging.INFO, "done"
    finally:
        fields = {
            "step": step,
            "path": path,
            "outcome": outcome,
            "seconds": round(time.monotonic() - start, 3),
        }
        log.log(
            level,
            "%(step)s %(path)s: %(outcome)s after %(seconds).1f s",
            fields,
            extra={"fields": fields},
        )
