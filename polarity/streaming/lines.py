"""Line streams: one message per line, from a replayable folder or a socket.

A folder source replays from its checkpoint after a restart; a socket source
cannot, so exactly-once holds only for folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_stream(spark: SparkSession, folder: str | None = None, host: str | None = None,
                     port: int | None = None, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A streaming table with one ``text`` row per line.

    Give a ``folder`` of text files (lines end at LF only, so blanks, empty
    lines and carriage returns inside a message are kept) or a ``host`` and
    ``port`` for a socket endpoint.
    """
    if (folder is None) == (host is None):
        raise ValueError("give either a folder or a host and port")
    if folder is not None:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(folder).select(F.col("value").alias("text"))
    if port is None:
        raise ValueError("a socket source needs a port")
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load().select(F.col("value").alias("text")))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``{data_dir}/{name}.parquet`` as it arrives.

    The table is one file or a folder of part files; the pattern in its path lets the
    file source take either.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
