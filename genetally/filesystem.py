"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """The sorted names in a folder; none if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each entry in a folder, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path(folder))
        }

    def uri(self, path: str) -> str:
        """Return a path as a fully qualified, percent-encoded URI for non-Hadoop libraries."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not publish {path}")

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed temporary file to `path`, atomically replacing any existing file."""
        source = self._path(temp_path)
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            jvm = self._spark._jvm
            rename_option = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
            options[0] = rename_option.OVERWRITE
            file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(source, target, options)

    def join(self, part_paths: Sequence[str], path: str) -> None:
        """Concatenate part files into a new file at `path` in the same folder. The parts may be deleted.

        Uses the file system's native concat where supported and falls back to a streaming copy.
        """
        target = self._path(path)
        sources = self._spark.sparkContext._gateway.new_array(
            self._path, len(part_paths)
        )
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        expected_size = sum(
            self._fs.getFileStatus(source).getLen() for source in sources
        )
        self._fs.create(target, False).close()
        try:
            self._fs.concat(target, sources)
        except (UnsupportedOperationException, IllegalArgumentException, Py4JJavaError):
            # Even HDFS rejects concat for some files, such as encrypted ones.
            self._stream(sources, target)
        if self._fs.getFileStatus(target).getLen() != expected_size:
            raise OSError(f"could not join the parts of {path}")

    def _stream(self, sources, target) -> None:
        output_stream = self._fs.create(target, True)
        try:
            for source in sources:
                input_stream = self._fs.open(source)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def make_folder(self, folder: str) -> "OwnFolder":
        """Create a folder that must not exist yet."""
        path = self._fs.makeQualified(self._path(folder))
        if self._fs.exists(path) or not self._fs.mkdirs(path):
            raise FileExistsError(folder)
        return OwnFolder(self._fs, path)


class OwnFolder:
    """Handle to a folder created by this process. This module exposes deletion only for these folders."""

    def __init__(self, fs, path):
        self._fs = fs
        self._path = path
        self.location: str = path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
