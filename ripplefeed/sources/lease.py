"""File-based locking that prevents concurrent runs of a job, even across Spark applications."""

import os
import socket
from collections.abc import Iterator
from contextlib import contextmanager

from ripplefeed.folder import Folder


class BusyError(RuntimeError):
    """Raised when an operation is rejected because a run is active."""


class Lease:
    """Exclusive run lock, acquired by writing a lock file to a shared directory.

    A run writes its lock file before checking for others, so two simultaneous runs may both fail but can never both
    acquire the lease. The file name includes the hostname and PID. If that process is killed, runs on the same host
    ignore the stale lock; on any other host, an operator must delete the file first.
    """

    def __init__(self, path: Folder, holder: str):
        self.folder = path
        self.holder = holder

    def is_held(self) -> bool:
        """Return whether any run holds the lease."""
        return bool(self._tickets())

    def require_free(self, own_ticket: str | None = None) -> None:
        """Raise `BusyError` if there is an active lock file other than `own_ticket`."""
        if other_locks := [name for name in self._tickets() if name != own_ticket]:
            raise BusyError(
                f"{self.holder} has an active run, whose ticket is {(self.folder / other_locks[0]).path}"
            )

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lease for the duration of the `with` block, or raise `BusyError` if it is already held."""
        with self.folder.draft(f"@{socket.gethostname()}@{os.getpid()}") as lock_file:
            lock_file.write_json(self.holder)
            self.require_free(own_ticket=lock_file.name)
            yield

    def _tickets(self) -> list[str]:
        return [name for name in self.folder.names() if not _is_stale(name)]


def _is_stale(lock_name: str) -> bool:
    _, is_local, pid = lock_name.partition(f"@{socket.gethostname()}@")
    if not is_local or os.name != "posix":
        return False
    try:
        os.getpgid(int(pid))
    except ProcessLookupError:
        return True
    return False
