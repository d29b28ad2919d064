"""A lease-based exclusive write lock for a directory, which expires if its holder dies."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from airtally.sources.files import Location

HEARTBEAT_SECONDS = 3.0
LEASE_SECONDS = 60.0


class ConcurrentWriteError(RuntimeError):
    """Raised when another job is writing to the same directory."""


@contextmanager
def sole_writer(folder: Location) -> Iterator[None]:
    """Hold the ``_lock/writer`` lock in ``folder``, or raise if an active job holds it.

    The holder touches the lock file every few seconds as a heartbeat. A competing writer polls the
    file: it raises ``ConcurrentWriteError`` if it sees a heartbeat, and takes over the stale lock
    if the lease expires without one.
    """
    # Use a subdirectory so that readers don't mistake heartbeats for changes to the parent.
    lock = folder / "_lock" / "writer"
    while not lock.create_if_absent():
        _await_release(lock, folder / "_lock" / "abandoned")
    released = Event()

    def send_heartbeats() -> None:
        while not released.wait(HEARTBEAT_SECONDS):
            lock.touch()

    heartbeat_thread = Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lock.remove()


def _await_release(lock: Location, stale_locks_dir: Location) -> None:
    initial_mtime = lock.modified_at()
    deadline = time.monotonic() + LEASE_SECONDS
    while (mtime := lock.modified_at()) is not None:
        if mtime != initial_mtime:
            raise ConcurrentWriteError(f"Another job holds {lock.path}")
        if time.monotonic() > deadline:
            # Competing writers use the same target name, so only one can move the stale lock.
            lock.move_to(stale_locks_dir / str(mtime))
            return
        time.sleep(HEARTBEAT_SECONDS / 10)
