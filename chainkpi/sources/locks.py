"""Lease-based file locks that serialize writes to a table across processes."""

import random
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from threading import Event, Thread

from chainkpi.sources.files import HadoopDirectory

# A lock file that has not been renewed for this long is treated as stale, left by a crashed job.
LEASE_SECONDS = 120
_RETRY_INTERVAL_SECONDS = 0.3


@contextmanager
def exclusive(claims: HadoopDirectory, names: Collection[str]) -> Iterator[None]:
    """Block until no other job has locked any of `names`, then hold the lock until the context exits.

    Each job writes its lock file to `claims` before checking for conflicts, so two jobs cannot both acquire it.
    """
    while True:
        lock_id = uuid.uuid4().hex
        with claims.temporary_file(lock_id, " ".join(names)):
            mtimes = claims.modification_times()
            other_locks = [
                name
                for name, mtime in mtimes.items()
                if name != lock_id and mtime > mtimes[lock_id] - LEASE_SECONDS
            ]
            if not any(
                set(names).intersection((claims.read_text(lock) or "").split())
                for lock in other_locks
            ):
                with _keep_lease_alive(claims, lock_id):
                    yield
                return
        time.sleep(random.uniform(0, _RETRY_INTERVAL_SECONDS))


@contextmanager
def _keep_lease_alive(claims: HadoopDirectory, own: str) -> Iterator[None]:
    def renew_lease() -> None:
        while not released.wait(LEASE_SECONDS / 10):
            claims.touch(own)

    released = Event()
    renewal_thread = Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        released.set()
        renewal_thread.join()
