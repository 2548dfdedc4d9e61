"""Basic file operations on the Hadoop file system that Spark uses for a path."""

import json
import re
from contextlib import closing
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved with the session's Hadoop configuration, for markers and other small files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/") or "/"

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def name(self) -> str:
        return self._path.getName()

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def as_glob(self) -> str:
        """Return the path with glob characters escaped so that Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)

    def matches(self, pattern: str = "*") -> list[str]:
        """Return the sorted glob matches relative to this directory, or an empty list if it does not exist."""
        jvm = self._spark._jvm
        glob = SharedPath(self._spark, f"{self.as_glob()}/{pattern}")
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.globStatus(glob._path)
        )
        # Fetch all paths as one string: each Py4J call is slow, and a directory may have thousands of entries.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(
            f",{listing}".split(f",{self._files.makeQualified(self._path)}/")[1:]
        )

    def create(self, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"Cannot move {self} to {target}.")

    def write_json(self, value: Any) -> None:
        self.create(json.dumps(value).encode())

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())
