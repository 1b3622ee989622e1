"""A commit log of versioned manifests that list a table's data folders.

Data is written to a new folder first and becomes visible only when a manifest references it. A job that
fails mid-write therefore leaves the table unchanged.
"""

import json
from dataclasses import asdict, dataclass, field

from gaugeline.files import FileSystem


@dataclass(frozen=True)
class Commit:
    """A full snapshot of a table's state after a write."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    layout: dict | None = None
    generation: int = 0


class CommitLog:
    """The manifests of one table. Supports concurrent readers but only one writer at a time."""

    def __init__(self, fs: FileSystem, table_path: str):
        self._files = fs
        self._folder = f"{table_path}/_commits"
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, listing the log folder only if the cached commit is missing or stale."""
        cached_number = self._known.number
        if not self._files.exists(self._uri(cached_number)) or self._files.exists(
            self._uri(cached_number + 1)
        ):
            manifest_name = self._files.last_name(f"{self._folder}/*.json")
            if manifest_name:
                self._known = Commit(
                    **json.loads(
                        self._files.read_text(f"{self._folder}/{manifest_name}")
                    )
                )
        return self._known

    def add(self, commit: Commit) -> None:
        """Publish `commit`, or raise `FileExistsError` if another writer took its number."""
        self._files.create(
            self._uri(commit.number), json.dumps(asdict(commit)).encode()
        )
        self._known = commit

    def manifests_before(self, commit: Commit) -> list[str]:
        uris = (
            f"{self._folder}/{name}"
            for name in self._files.names(f"{self._folder}/*.json")
        )
        return [uri for uri in uris if uri < self._uri(commit.number)]

    def _uri(self, commit_number: int) -> str:
        return f"{self._folder}/{commit_number:012d}.json"
