"""Hadoop FileSystem operations that the DataFrame API lacks. The file system is resolved from the path."""

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def names(self, subdir: str = "") -> list[str]:
        """List the directory's entry names, fetching them as a single string to avoid slow JVM round trips."""
        dir_path = self._path.suffix(f"/{subdir}") if subdir else self._path
        if not self._store.exists(dir_path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._store.listStatus(dir_path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory. ``new_name`` must not already exist."""
        if not self._store.rename(
            self._path.suffix(f"/{name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(
                f"could not rename {name} to {new_name} in {self._path.toString()}"
            )

    def modified_micros(self, relative_path: str) -> int | None:
        """Return a file's modification time in epoch microseconds, or None if it does not exist."""
        path = self._path.suffix(f"/{relative_path}")
        return (
            self._store.getFileStatus(path).getModificationTime() * 1000
            if self._store.exists(path)
            else None
        )
