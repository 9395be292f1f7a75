"""File and folder operations on any file system that the Spark session can access."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, a file stream silently skips files more than a week older than its newest file.
UNLIMITED_FILE_AGE = "10000000d"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the file system for `path`, such as file, hdfs or s3a."""
    return resolve(spark, path)[0].getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if `path` does not exist, and return the path."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    return path


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> str:
    """Create a small file and return its fully qualified path. Never overwrites an existing file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created during this run."""
    fs, hadoop_path = resolve(spark, folder)
    fs.delete(hadoop_path, True)


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a recursive file stream reader that also reads restored files with old timestamps."""
    reader = spark.readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the `column=value` folders directly under `path`."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Never overwrites an existing target."""
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def is_smaller_than(
    spark: SparkSession, path: str, limit: int, bytes_per_file: int = 0
) -> bool:
    """Check if the files under `path` total less than `limit` bytes. Listing stops at the limit."""
    fs, hadoop_path = resolve(spark, path)
    folders = [hadoop_path] if fs.exists(hadoop_path) else []
    total_bytes = 0
    while folders and total_bytes < limit:
        entries = fs.listStatusIterator(folders.pop())
        while total_bytes < limit and entries.hasNext():
            entry = entries.next()
            if entry.isDirectory():
                folders.append(entry.getPath())
            else:
                total_bytes += entry.getLen() + bytes_per_file
    return total_bytes < limit


def has_data(spark: SparkSession, path: str) -> bool:
    return not is_smaller_than(spark, path, 1)
