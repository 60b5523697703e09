"""Write independent outputs concurrently. A failed output does not block the others."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimforge.session import run_concurrently
from claimforge.sources.delimited import WrittenTable, write_table

log = logging.getLogger(__name__)


class JobError(RuntimeError):
    """Raised when a job cannot produce its requested outputs."""


@dataclass
class Exports:
    """Export results by output name: written tables, errors and skip reasons."""

    written: dict[str, WrittenTable] = field(default_factory=dict)
    failed: dict[str, BaseException] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)

    def skip(self, name: str, reason: str) -> None:
        """Mark an output as skipped and log the reason."""
        log.warning("Skipped %s: %s", name, reason)
        self.skipped[name] = reason

    def raise_failures(self) -> "Exports":
        """Raise :class:`JobError` if any output failed; otherwise return ``self``."""
        if self.failed:
            raise JobError(f"Failed to write {', '.join(self.failed)}") from next(
                iter(self.failed.values())
            )
        return self


def export_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    out_dir: str,
    file_format: str = "csv",
) -> Exports:
    """Build each table and overwrite ``out_dir/<name>`` with it."""

    def export_table(name: str) -> WrittenTable:
        return write_table(builders[name](), f"{out_dir}/{name}", file_format)

    exports = Exports()
    for name, future in run_concurrently(
        spark, {name: partial(export_table, name) for name in builders}
    ).items():
        if (error := future.exception()) is not None:
            log.error("Failed to write %s: %s", name, error)
            exports.failed[name] = error
        else:
            exports.written[name] = future.result()
            log.info("Wrote %s", exports.written[name].path)
    return exports
