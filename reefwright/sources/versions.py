"""Single-writer versioned directories whose visible files always belong to the latest committed write.

A plain overwrite deletes the old data before the new data exists. Here a write is staged in ``_versions/N``, which
external readers ignore, and is committed by adding a marker to ``_commits``. Only then is it published: renames
move the superseded files back under ``_versions`` and put the new files in their place. During publishing, each
affected directory contains an unreadable guard file, so external readers fail instead of seeing mixed versions.
An interrupted publish is completed the next time the directory is accessed through this module.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from posixpath import dirname, join
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from reefwright.sources.files import Folder

_VERSIONS = "_versions"
_MANIFEST = "_manifest.json"
_SHOWN = "_shown"
_READ_GUARD_FILE = "being-replaced.gz"


class VersionedFolder:
    """A directory of *parts* (subdirectories, or '' for the root). Each commit replaces a set of parts atomically.

    Frequent writers, such as streaming queries, can set ``keep`` to retain only their latest versions. Retention
    only deletes versions created by this instance; other runs' versions and unmanaged files are left untouched.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.folder = Folder(spark, path)
        self._versions, self._markers = (
            self.folder / _VERSIONS,
            self.folder / "_commits",
        )
        self._keep = keep
        self._own_markers: dict[int, str] = {}

    def labels(self) -> dict[int, str]:
        """Map each committed version to its label, such as a batch ID, and complete any interrupted publish."""
        parsed_markers = (name.partition("-") for name in self._markers.names())
        labels = {
            int(version): unquote(label)
            for version, _, label in parsed_markers
            if version.isdigit()
        }
        if labels and not (self._versions / f"{max(labels)}/{_SHOWN}").exists():
            self._show(max(labels), self._manifest(max(labels))["moves"])
        return labels

    def parts(self) -> list[str]:
        """Return the parts that contain files in the current version."""
        return sorted(set(map(dirname, self._files())))

    @contextmanager
    def new_version(
        self, label: str = "", dropping: Collection[str] = ()
    ) -> Iterator[str]:
        """Yield a staging path. On success, commit: overwrite the staged parts and drop those in ``dropping``."""
        old_files = self._files()
        version = (
            max(
                [
                    0,
                    *(int(name) for name in self._versions.names() if name.isdigit()),
                    *self.labels(),
                ]
            )
            + 1
        )
        staging_dir = self._versions.add_folder(str(version))
        yield staging_dir.path

        new_files = staging_dir.data_files()
        changed_parts = {*map(dirname, new_files), *dropping}
        file_versions = {
            name: file_version
            for name, file_version in old_files.items()
            if dirname(name) not in changed_parts
        }
        file_versions |= dict.fromkeys(new_files, version)
        moves = self._prepare_moves(version, old_files, new_files, changed_parts)
        (staging_dir / _MANIFEST).write_text(
            json.dumps({"files": file_versions, "moves": moves})
        )
        self._own_markers[version] = f"{version:010d}-{quote(label, safe='')}"
        self._markers.add_marker(self._own_markers[version])
        self._show(version, moves)
        if self._keep:
            for expired_version in set(sorted(self._own_markers)[: -self._keep]) - set(
                file_versions.values()
            ):
                self._markers.remove_own(self._own_markers.pop(expired_version))
                self._versions.remove_own(str(expired_version))

    def _files(self) -> dict[str, int]:
        """Map each current file to the version that wrote it."""
        return self._manifest(max(labels))["files"] if (labels := self.labels()) else {}

    def _manifest(self, version: int) -> dict:
        return json.loads((self._versions / f"{version}/{_MANIFEST}").read_text())

    def _prepare_moves(
        self,
        version: int,
        old_files: dict[str, int],
        new_files: list[str],
        changed_parts: set[str],
    ) -> list[list[str]]:
        """Stage guard files and return the ordered renames that publish a version. New parts move as whole directories."""
        version_dir = f"{_VERSIONS}/{version}"
        existing_parts = sorted(
            part for part in changed_parts if (self.folder / part).exists()
        )
        for i, part in enumerate(existing_parts):
            if unmanaged_files := [
                name
                for name in (self.folder / part).visible_names()
                if join(part, name) not in old_files
            ]:
                raise FileExistsError(
                    f"{join(self.folder.path, part, unmanaged_files[0])} was not written by this table"
                )
            (self.folder / f"{version_dir}/_blocker-{i}").write_text(
                "The files here are being replaced."
            )
        return [
            *(
                [f"{version_dir}/_blocker-{i}", join(part, _READ_GUARD_FILE)]
                for i, part in enumerate(existing_parts)
            ),
            *(
                [name, f"{_VERSIONS}/{old_files[name]}/superseded/{name}"]
                for name in old_files
                if dirname(name) in changed_parts
            ),
            *(
                [f"{version_dir}/{name}", name]
                for name in new_files
                if dirname(name) in existing_parts
            ),
            *(
                [f"{version_dir}/{part}", part]
                for part in sorted(
                    set(map(dirname, new_files)).difference(existing_parts)
                )
            ),
            *(
                [join(part, _READ_GUARD_FILE), f"{version_dir}/_lifted-{i}"]
                for i, part in enumerate(existing_parts)
            ),
        ]

    def _show(self, version: int, moves: list[list[str]]) -> None:
        for source, target in moves:
            (self.folder / source).move_to(self.folder / target)
        (self._versions / str(version)).add_marker(_SHOWN)
