"""Tables written once to the shared folder, so that later steps do not repeat the work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polarity.session import work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    The copy survives lost executors and ends the plan before it.  Its folder is new
    for each call and stays until the caller clears the checkpoint folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class LatestTable:
    """The table that a loop carries from round to round, of which only the last is kept."""

    def __init__(self, purpose: str) -> None:
        self.purpose = purpose
        self.path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, remove the table of the round before and read the new one."""
        spark = df.sparkSession
        path = work_dir(spark, self.purpose)
        df.write.parquet(path)
        if self.path:
            old = spark._jvm.org.apache.hadoop.fs.Path(self.path)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        self.path = path
        return spark.read.schema(df.schema).parquet(path)
