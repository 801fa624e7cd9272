"""A per-target journal of run attempts, used to prevent concurrent runs and resume failed ones.

Attempt N locks the target by creating `N.started` and releases it by writing `N.ended`. In between, each
`N.STEP.json` checkpoint lists the tables of all completed layers and their versions. The journal is append-only.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from tillhouse.errors import RunConflictError
from tillhouse.plans.tables import TABLES_BY_LAYER
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.location import Location


def get_completed_tables(lake: Lakehouse) -> dict[str, int]:
    """Map each table in a completed layer to the attempt that wrote it.

    If a table is missing or was overwritten by any job, its layer and all downstream layers are invalidated.
    """
    checkpoint_files = [
        name for name in _list_entry_names(lake) if name.endswith(".json")
    ]
    checkpoint = (
        json.loads((_folder(lake) / max(checkpoint_files)).read_text())
        if checkpoint_files
        else {}
    )
    completed = {}
    for tables in TABLES_BY_LAYER:
        if not all(
            table in checkpoint and checkpoint[table][1] == lake.version(table)
            for table in tables
        ):
            break
        completed.update({table: checkpoint[table][0] for table in tables})
    return completed


class Attempt:
    """Context manager that holds an exclusive lock on the target for one run.

    A killed run never writes its end marker, leaving a stale lock. `take_over` acquires the lock anyway; if the
    earlier attempt is still running, it aborts before its next write.
    """

    def __init__(self, lake: Lakehouse, take_over: bool = False):
        self._lake = lake
        self._take_over = take_over
        self._finished: dict[str, int] = {}
        self._steps = 0
        self.number = 0

    def __enter__(self) -> Attempt:
        _folder(self._lake).make_folder()
        last_attempt = max(_list_attempt_numbers(self._lake, "started"), default=0)
        can_acquire = (
            not last_attempt
            or self._take_over
            or _entry_path(self._lake, last_attempt, "ended").exists()
        )
        if not (
            can_acquire and _entry_path(self._lake, last_attempt + 1, "started").claim()
        ):
            raise RunConflictError(
                f"another run holds {self._lake.root}; if it is dead, take the target over"
            )
        self.number = last_attempt + 1
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        outcome = f"failed: {error_type.__name__}" if error_type else "succeeded"
        _entry_path(self._lake, self.number, "ended").write_text(outcome)

    @property
    def lake(self) -> Lakehouse:
        """The guarded lakehouse that this attempt must use for all writes."""
        return self._lake.guarded(self.check_not_replaced)

    def check_not_replaced(self, table: str) -> None:
        """Guard a write by raising `RunConflictError` if a later attempt has taken over the lock."""
        if _entry_path(self._lake, self.number + 1, "started").exists():
            raise RunConflictError(
                f"a later run took {self._lake.root} over before {table} was written"
            )

    def start_from(self, completed: dict[str, int]) -> None:
        """Checkpoint the tables reused from earlier attempts; all others will be rewritten."""
        self._finished = dict(completed)
        self.finish(())

    def finish(self, tables: Iterable[str]) -> None:
        """Record that this attempt has written all tables of a layer."""
        self._finished.update(dict.fromkeys(tables, self.number))
        self._steps += 1
        checkpoint = {
            table: [attempt, self._lake.version(table)]
            for table, attempt in self._finished.items()
        }
        _entry_path(self._lake, self.number, f"{self._steps}.json").write_text(
            json.dumps(checkpoint)
        )


@contextmanager
def exclusive(lake: Lakehouse, take_over: bool = False) -> Iterator[Lakehouse]:
    """Lock the target for a job other than a full refresh, and yield the lakehouse to write to.

    If the job overwrites every table in the first incomplete layer, that layer is marked as completed.
    """
    with Attempt(lake, take_over) as attempt:
        initial_versions = {
            table: lake.version(table) for tables in TABLES_BY_LAYER for table in tables
        }
        yield attempt.lake
        completed = get_completed_tables(lake)
        next_layer = next(
            (tables for tables in TABLES_BY_LAYER if tables[0] not in completed), ()
        )
        if next_layer and all(
            lake.version(table) != initial_versions[table] for table in next_layer
        ):
            attempt.start_from(completed)
            attempt.finish(next_layer)


def _folder(lake: Lakehouse) -> Location:
    return lake.root / "_runs"


def _entry_path(lake: Lakehouse, attempt_number: int, suffix: str) -> Location:
    return _folder(lake) / f"{attempt_number:08d}.{suffix}"


def _list_entry_names(lake: Lakehouse) -> list[str]:
    return _folder(lake).names() if _folder(lake).exists() else []


def _list_attempt_numbers(lake: Lakehouse, suffix: str) -> list[int]:
    return [
        int(name.partition(".")[0])
        for name in _list_entry_names(lake)
        if name.endswith(f".{suffix}")
    ]
