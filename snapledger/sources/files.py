"""File system helpers for any storage accessible through the session's Hadoop configuration."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uri_to_path(uri_col: str) -> Column:
    """Normalize a column of URIs from a file listing to the path format returned by scans."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        r"^([^:/]+):///",
        "$1:/",
    )


def get_input_file_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files, reusing Spark's existing listing."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    # Keep the array in the JVM; Py4J would transfer it one path at a time.
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(jdf, spark).select(uri_to_path("value").alias("path"))


class Folder:
    """A folder identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.uri}/{name}"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._locate(""))

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted names in a subfolder, skipping hidden ones as Spark does. A missing subfolder is empty."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target = self._locate(name)
        temp_path = self._hadoop_path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        self._write(temp_path, text, rewrite=False)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(self.path(name))

    def set_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        self._write(self._locate(name), text, rewrite=True)

    def _write(self, path, text: str, rewrite: bool) -> None:
        stream = self._fs.create(path, rewrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
