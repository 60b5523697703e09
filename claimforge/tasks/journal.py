"""Journaling of rows as a task produces them, for results that cost money to regenerate."""

import json
import threading
import time
import uuid
from typing import Self

from pyarrow import fs

# Files on object stores become visible only when closed, so a write triggers a rollover after this interval.
ROLLOVER_INTERVAL_SECONDS = 1.0


class Journal:
    """A rolling JSON Lines writer for a shared directory, given as a Spark-style URI."""

    def __init__(self, directory_uri: str) -> None:
        scheme, _, path = directory_uri.partition(":")
        if scheme == "file":
            self.store = fs.LocalFileSystem()
            self.folder = path
        else:
            self.store, self.folder = fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}:{path}"
            )
        self.store.create_dir(self.folder)
        self.file = None
        self.closed_at = time.monotonic()
        self.writing = threading.Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._roll()

    def record(self, row: dict) -> None:
        """Write and flush one row so that it survives a task failure."""
        with self.writing:
            if self.file is None:
                self.file = self.store.open_output_stream(
                    f"{self.folder}/{uuid.uuid4().hex}.json"
                )
            self.file.write(f"{json.dumps(row)}\n".encode())
            self.file.flush()
            if time.monotonic() - self.closed_at >= ROLLOVER_INTERVAL_SECONDS:
                self._roll()

    def _roll(self) -> None:
        if self.file is not None:
            self.file.close()
        self.file, self.closed_at = None, time.monotonic()
