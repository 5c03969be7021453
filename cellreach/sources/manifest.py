"""Manifests that track which files make up a table or an index in a shared directory."""

import json

from pyspark.sql import SparkSession

from cellreach.sources.filesystem import FileSystem


class Manifest:
    """Versioned JSON files, the latest of which holds the current state. Supports one writer per directory at a time.

    Data files are written under new names and become visible only when a manifest lists them, so an interrupted job
    has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)
        self._folder = f"{folder}/manifests"
        self._own: list[str] = []

    def read(self) -> dict | None:
        """Return the latest committed state, or None if nothing has been committed."""
        names = self._names()
        return (
            json.loads(self._files.read_text(f"{self._folder}/{names[-1]}"))
            if names
            else None
        )

    def commit(self, state: dict) -> None:
        """Commit ``state`` as a new version. Of the manifests this instance wrote, only the last two are retained."""
        version = (
            max((int(name.removesuffix(".json")) for name in self._names()), default=0)
            + 1
        )
        self._own.append(f"{self._folder}/{version:09d}.json")
        self._files.create_text(self._own[-1], json.dumps(state))
        if len(self._own) > 2:
            self._files.remove(self._own.pop(0))

    def _names(self) -> list[str]:
        return [
            name for name in self._files.names(self._folder) if name.endswith(".json")
        ]
