"""Track the landed files claimed by each scheduled run, and whether the run has finished."""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from airtally.sources.files import Location
from airtally.sources.partitioned import validate_folder_name

# Every Nth entry checkpoints all previously claimed files, so no run reads the whole journal.
_ENTRIES_PER_SUMMARY = 64

FilesByFeed = Mapping[str, Sequence[str]]


class RunClaim(NamedTuple):
    """A run ID and the files assigned exclusively to that run, grouped by feed."""

    run_id: str
    files: FilesByFeed


class RunJournal:
    """A directory of ``<number>-<run id>.json`` entries. Supports only one writer at a time.

    A run claims its files before loading any of them. A retry therefore loads the same files, even
    if more have landed since, and each file is assigned to exactly one run.
    """

    def __init__(self, directory: Location):
        self._folder = directory

    def claim_of(self, run_id: str) -> RunClaim | None:
        """Return the run's claim, or None if it has none."""
        matches = (
            name for name in self._names() if name.partition("-")[2] == f"{run_id}.json"
        )
        return next(map(self._claim, matches), None)

    def unfinished(self) -> RunClaim | None:
        """Return the latest claim if its run is unfinished. Earlier runs are always finished."""
        latest = next(map(self._claim, self._names()[-1:]), None)
        return latest if latest and not self.has_finished(latest) else None

    def claim(self, run_id: str, landed: FilesByFeed) -> RunClaim | None:
        """Claim all unclaimed landed files. If there are none, write nothing and return None."""
        names = self._names()
        claimed = set(self._claimed_files(names))
        new_files = {
            feed: [f for f in files if (feed, f) not in claimed]
            for feed, files in landed.items()
        }
        if not any(new_files.values()):
            return None
        entry = {"run_id": validate_folder_name(run_id), "files": new_files}
        if len(names) % _ENTRIES_PER_SUMMARY == 0:
            entry["earlier"] = sorted(claimed)
        temp_path = self._folder / "_drafts" / uuid4().hex
        temp_path.write_text(json.dumps(entry))
        temp_path.move_to(self._folder / f"{len(names):08}-{run_id}.json")
        return RunClaim(run_id, new_files)

    def has_finished(self, claim: RunClaim) -> bool:
        """Return whether the run has loaded its files and written its results."""
        return (self._folder / "_finished" / claim.run_id).exists()

    def finish(self, claim: RunClaim) -> None:
        """Mark the run as finished."""
        (self._folder / "_finished" / claim.run_id).create_if_absent()

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]

    def _entry(self, name: str) -> dict:
        return json.loads((self._folder / name).read_text())

    def _claim(self, name: str) -> RunClaim:
        entry = self._entry(name)
        return RunClaim(entry["run_id"], entry["files"])

    def _claimed_files(self, names: list[str]) -> Iterator[tuple[str, str]]:
        for entry in map(self._entry, reversed(names)):
            yield from (
                (feed, file) for feed, files in entry["files"].items() for file in files
            )
            if "earlier" in entry:
                yield from map(tuple, entry["earlier"])
                return
