"""Rename-based commit protocol: a crash at any point leaves a table with either its old or its new data.

New files are written once, to `LAYER/_staging/NAME/ID`. Replaced files move to `LAYER/_replaced/NAME/ID`, where they
remain available for rolling back a bad load until a storage retention policy or an operator deletes them.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError

from tillhouse.sources.location import Location

_SWAP_PLAN_FILE = "_swap.json"


class TableFolder:
    """Stages files and commits them to a table's `current` folder."""

    def __init__(self, layer: Location, name: str):
        self.current = layer / f"{name}.parquet"
        self._staging = layer / f"_staging/{name}"
        self._replaced = layer / f"_replaced/{name}"

    def staged(self) -> AbstractContextManager[Location]:
        """Return a context manager that creates a new staging folder. Folder names sort chronologically."""
        return (
            self._staging
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        ).filling()

    def replaced_by(self, staged_name: str) -> Location:
        """Return the backup location of the files replaced by the named staging folder."""
        return self._replaced / staged_name

    def swap_whole(self, staged: Location) -> None:
        """Replace the current folder with the staged one. Moving the current folder to backup is the commit point."""
        self.recover()
        if self.current.exists():
            self.current.move_to(self.replaced_by(staged.name))
        _move_once(staged, self.current)

    def swap_files(self, staged: Location, outgoing: Sequence[str]) -> None:
        """Replace the `outgoing` files with the staged files. Writing the swap plan is the commit point."""
        incoming = [
            file.path_below(staged)
            for file in staged.files()
            if file.name.endswith(".parquet")
        ]
        (staged / _SWAP_PLAN_FILE).write_text(
            json.dumps({"outgoing": outgoing, "incoming": incoming})
        )
        self.recover()

    def recover(self) -> None:
        """Roll committed swaps forward. Safe to run concurrently with the writer, since each path moves only once."""
        for name in self._staging.names() if self._staging.exists() else ():
            staged = self._staging / name
            backup = self.replaced_by(name)
            if plan := _read_plan(staged / _SWAP_PLAN_FILE):
                for path in plan["outgoing"]:
                    _move_once(self.current / path, backup / path)
                for path in plan["incoming"]:
                    _move_once(staged / path, self.current / path)
                _move_once(staged, backup / "_staging")
            elif backup.exists() and not self.current.exists():
                _move_once(staged, self.current)


def _read_plan(file: Location) -> dict | None:
    try:
        return json.loads(file.read_text())
    except Py4JJavaError:
        if file.exists():
            return json.loads(file.read_text())
        return None


def _move_once(source: Location, target: Location) -> None:
    """Move `source` to `target`, doing nothing if it has already been moved."""
    try:
        source.move_to(target)
    except (OSError, Py4JJavaError):
        if source.exists() or not target.exists():
            raise
