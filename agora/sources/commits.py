"""A commit log that lets several writers add to one place without missing each other.

Every commit is a file named by its number, 1, 2, ..., that holds the version it adds.  A writer
creates the number after the last one it has seen, and only if no file has that name yet.  So of two writers
that looked at the same state one fails, and finds out what it must check again.

Layout under a destination::

    dest/data/<version>/...      what one commit adds
    dest/log/<number>            the version's name
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from agora.sources.storage import file_at


class UnfinishedCommitError(RuntimeError):
    """A writer created the next number but not its content: it is about to finish, or it died there."""


def _entry(dest: str, number: int) -> str:
    return f"{dest.rstrip('/')}/log/{number:012d}"


def committed_versions(spark: SparkSession, dest: str) -> list[str]:
    """The versions committed under ``dest``, in the order of their numbers."""
    files, folder = file_at(spark, f"{dest.rstrip('/')}/log")
    if not files.exists(folder):
        return []
    numbers = sorted(int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit())
    versions = []
    for number in numbers:
        stream = files.open(file_at(spark, _entry(dest, number))[1])
        versions.append(bytes(stream.readAllBytes()).decode())
        stream.close()
    # Only the last entry can be unfinished, and then it adds nothing yet.
    return versions if not versions or versions[-1] else versions[:-1]


def commit(spark: SparkSession, dest: str, version: str, seen: int) -> bool:
    """Add ``version`` after the ``seen`` commits that the caller has taken into account; False if there is another one by now.

    Raises :class:`UnfinishedCommitError` if that other one has no content, so that it never comes after this one unnoticed.
    """
    files, entry = file_at(spark, _entry(dest, seen + 1))
    try:
        stream = files.create(entry, False)
    except Py4JJavaError:
        if not files.exists(entry):
            raise
        if len(committed_versions(spark, dest)) <= seen:
            raise UnfinishedCommitError(f"{entry} is empty; try again, and remove it if its writer has died") from None
        return False
    stream.writeBytes(version)
    stream.close()
    return True
