"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder, which is created on first write."""
        return OwnFolder(self._spark, f"{self.uri}/{prefix}_{uuid.uuid4().hex}")

    def is_at(self, uri: str) -> bool:
        """Return whether ``uri`` refers to this folder, with or without a scheme."""
        locations = (self._locate(""), Folder(self._spark, uri)._locate(""))
        return len({fs.makeQualified(path).toString() for fs, path in locations}) == 1

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def subfolders(self) -> list["Folder"]:
        """Return the immediate subfolders, or an empty list if this folder does not exist."""
        fs, path = self._locate("")
        entries = fs.listStatus(path) if fs.exists(path) else ()
        return [
            self / entry.getPath().getName() for entry in entries if entry.isDirectory()
        ]

    def move_files_to(self, target: "Folder") -> None:
        """Move each file to the same relative path under ``target``, skipping files that already exist there.

        The destination folders must exist.
        """
        fs, path = self._locate("")

        def move_recursively(source_dir, target_dir) -> None:
            for entry in fs.listStatus(source_dir):
                source_path = entry.getPath()
                target_path = target_dir.suffix(f"/{source_path.getName()}")
                if entry.isDirectory():
                    move_recursively(source_path, target_path)
                elif not fs.exists(target_path) and not fs.rename(
                    source_path, target_path
                ):
                    raise OSError(f"{source_path} could not be moved to {target_path}.")

        move_recursively(path, target._locate("")[1])

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        fs, path = self._locate(name)
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self, name: str) -> tuple:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.uri}/{name}"
        )
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A folder created by the current run. Only these folders support deletion."""

    def remove(self, name: str = "") -> None:
        """Recursively delete one entry, or the whole folder if ``name`` is omitted."""
        fs, path = self._locate(name)
        fs.delete(path, True)
