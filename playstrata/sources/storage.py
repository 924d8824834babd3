"""Folder operations on whichever file system Spark is configured for."""

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system; ``str()`` returns its fully qualified path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._as_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(path).toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "Folder":
        return self._at(f"{self._location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return self._at(self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path components."""
        return self._path.depth()

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created."""
        self._fs.delete(self._path, True)

    def size(self) -> int:
        """Return the total size of the contents in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, excluding hidden ones."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        entries = (
            self._fs.globStatus(self._as_path(f"{literal_glob(str(self))}/{pattern}"))
            or []
        )
        return sorted(
            entry.getPath().toString().removeprefix(f"{self}/") for entry in entries
        )

    def descendants(self, levels: int) -> list[str]:
        """Return the relative paths of subfolders at depth ``levels``, excluding hidden ones."""
        names = self.subfolders()
        if levels == 1:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in (self / name).descendants(levels - 1)
        ]

    def numbered(self) -> list["Folder"]:
        """Return the subfolders created by :meth:`next_numbered`, oldest first."""
        return [
            self / name for name in self.matches("v*") if re.fullmatch(r"v\d{8}", name)
        ]

    @contextmanager
    def next_numbered(self, staging_area: "Folder") -> Iterator["Folder"]:
        """Yield a staging folder and commit it as the next numbered subfolder on success.

        The commit is a single rename and does not move any existing data.
        """
        with (staging_area / _new_timestamped_id())._removed_on_failure() as staging:
            yield staging
        latest_version = max(
            (int(folder.name[1:]) for folder in self.numbered()), default=0
        )
        staging._move_to(self / f"v{latest_version + 1:08}")

    @contextmanager
    def replacement(self) -> Iterator["Folder"]:
        """Yield a staging folder that replaces this folder on success.

        Existing data stays readable during the write, including by the job replacing it, and is
        unchanged if the block fails. Replaced data is archived in ``_previous``, never deleted.
        """
        write_id = _new_timestamped_id()
        with (
            self.parent / f"_staging/{self.name}-{write_id}"
        )._removed_on_failure() as staging:
            yield staging
        self._swap_in(staging, self._previous_versions() / write_id, levels=0)

    @contextmanager
    def partial_replacement(self, levels: int) -> Iterator["Folder"]:
        """Like :meth:`replacement`, but replace only the subfolders staged at depth ``levels``.

        The commit takes multiple renames. If the process crashes midway, :meth:`recover`
        completes it.
        """
        self.recover(levels)
        with (
            self._staged_parts() / _new_timestamped_id()
        )._removed_on_failure() as staging:
            yield staging
        # The archive folder for the old partitions also marks the staged write as complete.
        self._previous_parts(staging.name).create()
        self.recover(levels)

    def recover(self, levels: int) -> bool:
        """Commit any :meth:`partial_replacement` that is fully staged but still pending.

        Returns whether any was found.
        """
        staged_ids = self._staged_parts().subfolders()
        ready_ids = [
            write_id
            for write_id in staged_ids
            if self._previous_parts(write_id).exists()
        ]
        for write_id in ready_ids:
            staging = self._staged_parts() / write_id
            archive = self._previous_parts(write_id)
            self._swap_in(staging, archive, levels)
            if staging.exists():
                staging._move_to(archive / "_finished")
        return bool(ready_ids)

    def set_aside(self) -> list["Folder"]:
        """Return the folders archived by completed replacements."""
        archive_root = self._previous_versions()
        pending = {
            self._previous_parts(write_id).name
            for write_id in self._staged_parts().subfolders()
        }
        return [
            archive_root / name
            for name in archive_root.matches("*")
            if name not in pending
        ]

    @contextmanager
    def _removed_on_failure(self) -> Iterator["Folder"]:
        try:
            yield self
        except Exception:
            self.remove()
            raise

    @property
    def _path(self) -> JavaObject:
        return self._as_path(self._location)

    def _at(self, location: str) -> "Folder":
        folder = copy.copy(self)
        folder._location = location
        return folder

    def _previous_versions(self) -> "Folder":
        return self.parent / f"_previous/{self.name}"

    def _staged_parts(self) -> "Folder":
        return self.parent / f"_staging/{self.name}"

    def _previous_parts(self, write_id: str) -> "Folder":
        """Return the archive for replaced partitions, hidden because it is not a full version."""
        return self._previous_versions() / f"_parts-{write_id}"

    def _swap_in(self, staging: "Folder", archive: "Folder", levels: int) -> None:
        if not self.exists():
            staging._move_to(self)
        elif levels:
            for name in staging.subfolders():
                (self / name)._swap_in(staging / name, archive / name, levels - 1)
        else:
            self._move_to(archive)
            staging._move_to(self)

    def _move_to(self, target: "Folder") -> None:
        target.parent.create()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _new_timestamped_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
