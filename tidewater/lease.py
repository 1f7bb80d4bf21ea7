"""One writer at a time for a warehouse that several runs may start on.

Runs queue as in Lamport's bakery: each takes a number above those it sees and
goes ahead when it holds the lowest.  Numbers are small files in a folder that
all runs reach.  A run renews its file while it lives; that of a run that died
is passed over after a while, so it blocks nobody.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import SparkSession


class LeaseLost(RuntimeError):
    """The lease couldn't be renewed in time, so another run may hold it."""


class Lease:
    """Use as a context: entering waits for the runs ahead.

    ``lifetime`` is how many seconds a run may stay silent before others pass
    it.  Ages are measured by the file system's own clock.
    """

    def __init__(self, spark: SparkSession, folder: str, lifetime: float = 60.0, pause: float = 0.2):
        self._jvm, self._folder, self._lifetime, self._pause = spark._jvm, folder, lifetime, pause
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._id, self._ended = uuid.uuid4().hex, threading.Event()
        self._renewed = 0.0

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}" if name else self._folder)

    def _touch(self, name: str) -> int:
        """Write an empty file and return the time that the file system gives it."""
        began = time.monotonic()
        self._fs.create(self._path(name), True).close()
        self._renewed = began
        return self._fs.getFileStatus(self._path(name)).getModificationTime()

    def _living(self, kind: str, now: int) -> list[str]:
        files = [(s.getPath().getName(), s.getModificationTime()) for s in self._fs.listStatus(self._path(""))]
        return sorted(name for name, at in files if name.startswith(kind) and now - at < self._lifetime * 1000)

    def _renew(self) -> None:
        while not self._ended.wait(self._lifetime / 6):
            self._touch(self._ticket)

    def __enter__(self) -> Lease:
        entering = f"entering-{self._id}"
        now = self._touch(entering)
        number = 1 + max((int(name.split("-")[1]) for name in self._living("ticket-", now)), default=0)
        self._ticket = f"ticket-{number:012d}-{self._id}"
        self._touch(self._ticket)
        self._fs.delete(self._path(entering), False)
        self._renewing = threading.Thread(target=self._renew, daemon=True)
        self._renewing.start()
        try:
            while True:
                # Who is no longer entering has a ticket by now, so tickets are listed second.
                now = self._fs.getFileStatus(self._path(self._ticket)).getModificationTime()
                if not self._living("entering-", now) and self._living("ticket-", now)[0] == self._ticket:
                    return self
                time.sleep(self._pause)
        except BaseException:
            self.__exit__()
            raise

    def confirm(self) -> None:
        """Raise an error if another run may have taken over."""
        if time.monotonic() - self._renewed > self._lifetime / 2:
            raise LeaseLost(self._folder)

    def __exit__(self, *error: object) -> None:
        self._ended.set()
        self._renewing.join()
        self._fs.delete(self._path(self._ticket), False)
