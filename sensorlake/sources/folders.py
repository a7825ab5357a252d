"""Folders of any storage that Spark can reach, as the stored table needs them:
listing, small text files, and moves that never replace anything."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folders:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        conf = spark._jsc.hadoopConfiguration()
        top = self._path(root)
        self._fs = top.getFileSystem(conf)
        self._context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.makeQualified(top).toUri(), conf)
        self._no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)

    def names(self, pattern: str, levels: int = 1) -> list[str]:
        """The last ``levels`` parts of every path that matches a pattern."""
        found = self._fs.globStatus(self._path(pattern)) or []
        return ["/".join(s.getPath().toString().rsplit("/", levels)[1:]) for s in found]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            self._io.write(text, stream, "UTF-8")
        finally:
            stream.close()

    def move(self, source: str, target: str) -> bool:
        """Move a folder in one step, parent folders made as needed.  False,
        and nothing moved, where the target exists."""
        to = self._path(target)
        self._fs.mkdirs(to.getParent())
        try:
            self._context.rename(self._path(source), to, self._no_options)
        except Py4JJavaError as error:
            if self._fs.exists(to) and self._fs.exists(self._path(source)):
                return False
            raise error
        return True

    def move_away(self, source: str, target: str) -> None:
        """Move a folder to a new place if it is there."""
        if self._fs.exists(self._path(source)) and not self.move(source, target):
            raise FileExistsError(target)

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
