"""All-or-nothing replacement of outputs, so that readers never see a partial write.

`publishing` keeps an output at a fixed path. A `VersionedFolder` instead stores each version's
files in a new subfolder and commits it with a numbered manifest in ``_versions``. In both cases a
failed write leaves the previous output in place. Assumes a single writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetgauge.sources import files

# The edition ID that this process last published at each path.
_OWN_EDITIONS: dict[str, str] = {}


class VersionedFolder:
    """A folder whose contents are tracked by one JSON manifest per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Return the current version, or 0. Binary search avoids listing a long history."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def note(self, version: int) -> dict:
        """Read the manifest committed for ``version``."""
        if self._lacks(version):
            reason = f"no version {version}" if version else "no published output"
            raise FileNotFoundError(f"There is {reason} at {self.path}.")
        return json.loads(files.read_text(self._spark, self._note_path(version)))

    def commit(self, version: int, manifest: dict) -> None:
        """Commit ``manifest`` as ``version``. Fails if another writer already committed it."""
        files.create_text_atomically(
            self._spark, self._note_path(version), json.dumps(manifest)
        )

    def _lacks(self, version: int) -> bool:
        return not files.exists(self._spark, self._note_path(version))

    def _note_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


def unique_version_subfolder(version: int) -> str:
    """Return a subfolder name for ``version`` that cannot collide with a failed attempt's."""
    return f"v{version:06d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder, which is renamed to ``path/current`` if the block succeeds.

    The previous output is deleted if this process published it. Otherwise it is only moved to a
    sibling ``_replaced-`` folder, which Spark's readers skip.
    """
    edition_id = uuid.uuid4().hex
    current_path = _current_path(path)
    staging_path, backup_path = (
        f"{path.rstrip('/')}/_{kind}-{edition_id}" for kind in ("draft", "replaced")
    )
    try:
        yield staging_path
        files.create_text_atomically(spark, f"{staging_path}/_EDITION-{edition_id}", "")
    except BaseException:
        files.delete(spark, staging_path)
        raise

    if has_previous := files.exists(spark, current_path):
        files.rename(spark, current_path, backup_path)
    try:
        files.rename(spark, staging_path, current_path)
    except BaseException:
        if has_previous:
            files.rename(spark, backup_path, current_path)
        raise
    own_previous_id, _OWN_EDITIONS[current_path] = (
        _OWN_EDITIONS.get(current_path),
        edition_id,
    )
    if own_previous_id and files.exists(
        spark, f"{backup_path}/_EDITION-{own_previous_id}"
    ):
        files.delete(spark, backup_path)


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the folder that holds the current output at ``path``."""
    if not files.exists(spark, _current_path(path)):
        raise FileNotFoundError(f"There is no published output at {path}.")
    return _current_path(path)


def _current_path(path: str) -> str:
    return f"{path.rstrip('/')}/current"
