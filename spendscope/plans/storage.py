"""Where jobs write, and how a multi-dataset result is published whole.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder. A job never
overwrites a path: it writes a new version folder, and readers only see a
version once its commit record exists, so a failed or stopped run leaves the
previous version in place and a reader never sees half of a new one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared work folder, read from the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/") + "/spendscope"


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{new_version()}"


class Publication:
    """A folder of versioned datasets with a commit log.

    ``root/v=<version>/<dataset>`` holds the data and ``root/_commits`` one
    row per committed version. A version becomes visible when its commit
    row is written, after all of its datasets.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> str:
        return new_version()

    def dataset_path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def commit(self, version: str, note: str = "") -> None:
        row = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc), note)],
            "version string, committed_at timestamp, note string",
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def commits(self) -> DataFrame:
        return self.spark.read.schema("version string, committed_at timestamp, note string").parquet(
            f"{self.root}/_commits"
        )

    def latest(self) -> str | None:
        """The newest committed version, or None before the first commit."""
        try:
            row = self.commits().agg(F.max("version").alias("v")).first()
        except Exception as exc:  # the commit log does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row["v"] if row else None


# Date-keyed tables are stored in one folder per calendar month, each file
# sorted by date: a date-range read prunes whole months by folder and the
# remaining row groups by their date statistics, without a tiny file per day.
MONTH_COLUMN = "date_month"


def write_by_month(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Write a table with a ``date`` column partitioned by month, sorted by date.

    ``gathered`` says that few partitions share a month, so the rows need not move first.
    """
    df = df.withColumn(MONTH_COLUMN, F.trunc("date", "month"))
    if not gathered:
        df = df.hint("rebalance", MONTH_COLUMN)
    df.sortWithinPartitions(MONTH_COLUMN, "date").write.partitionBy(MONTH_COLUMN).parquet(path)


# Rows that several tables sum by day are stored in buckets of a third of a month. Sums by
# this column and others then need no shuffle, and their rows come out gathered by month.
SPAN_COLUMN = "date_span"
SPAN_BUCKETS = 64


def with_span(df: DataFrame) -> DataFrame:
    """Rows with the third of the month that their ``date`` lies in, gathered by it."""
    third = F.least(F.floor((F.dayofmonth("date") - 1) / 10), F.lit(2)).cast("int")
    return df.withColumn(SPAN_COLUMN, F.date_add(F.trunc("date", "month"), third * 10)).repartition(SPAN_BUCKETS, SPAN_COLUMN)


def day_keys(df: DataFrame) -> list[str]:
    """The columns that stand for a day in sums over ``df``."""
    return ["date", SPAN_COLUMN] if SPAN_COLUMN in df.columns else ["date"]


def store_by_span(df: DataFrame, path: str) -> DataFrame:
    """Store rows made :func:`with_span` in buckets and read them back.

    The catalog tells Spark of the buckets. Its entry goes at once; the files stay.
    """
    spark, name = df.sparkSession, f"by_span_{uuid.uuid4().hex}"
    df.write.bucketBy(SPAN_BUCKETS, SPAN_COLUMN).option("path", path).format("parquet").saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def read_by_month(spark: SparkSession, path: str, schema, start=None, end=None, folders: list[str] | None = None) -> DataFrame:
    """Read a month-partitioned table with its declared schema, optionally a date range.

    ``folders`` are the month folders to read, all by default.
    The range becomes a filter on the month folders (partition pruning) and
    on ``date`` (pushed to the Parquet reader); the month column is dropped.
    """
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField(MONTH_COLUMN, T.DateType())])
    df = spark.read.schema(full).option("basePath", path).parquet(*(folders or [path]))
    if start is not None:
        df = df.where(
            (F.col(MONTH_COLUMN) >= F.trunc(F.lit(start).cast("date"), "month"))
            & (F.col("date") >= F.lit(start).cast("date"))
        )
    if end is not None:
        df = df.where((F.col(MONTH_COLUMN) <= F.lit(end).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))
    return df.select(*schema.fieldNames())


# -- versions made of parts ------------------------------------------------------
#
# A refresh writes only the months it changes. Its version lists, for every dataset and
# month, the version whose folder holds the rows, so all others are read where they are.

PARTS = "_parts"
PARTS_SCHEMA = "dataset string, part string, version string"
WHOLE = "all"


def month_folders(df: DataFrame) -> set[str]:
    """The months that a table written by :func:`write_by_month` holds, from its file listing."""
    return {f.split(f"/{MONTH_COLUMN}=")[1].split("/")[0] for f in df.inputFiles() if f"/{MONTH_COLUMN}=" in f}


def write_parts(pub: Publication, version: str, parts: dict[tuple[str, str], str]) -> None:
    """List the version that holds each ``(dataset, month)``; undated datasets have the part ``WHOLE``."""
    rows = [(dataset, part, owner) for (dataset, part), owner in sorted(parts.items())]
    pub.spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.parquet(pub.dataset_path(version, PARTS))


def read_parts(pub: Publication, version: str) -> dict[tuple[str, str], str]:
    rows = pub.spark.read.schema(PARTS_SCHEMA).parquet(pub.dataset_path(version, PARTS)).collect()
    return {(r["dataset"], r["part"]): r["version"] for r in rows}


def part_paths(pub: Publication, parts: dict[tuple[str, str], str], dataset: str, start=None, end=None) -> list[str]:
    """The folders of a dataset's parts, those of a date range if given."""
    first, last = (str(d)[:7] if d is not None else None for d in (start, end))
    return [
        pub.dataset_path(owner, dataset) + ("" if part == WHOLE else f"/{MONTH_COLUMN}={part}")
        for (name, part), owner in sorted(parts.items())
        if name == dataset and (first is None or part[:7] >= first) and (last is None or part[:7] <= last)
    ]


def dataset_root(spark: SparkSession, name: str) -> str:
    """The folder that holds the versions of one named dataset."""
    return f"{work_root(spark)}/datasets/{name}"


def store_dataset(df: DataFrame, name: str, by_month: bool = False) -> DataFrame:
    """Store a result as the new version of a named dataset; return the stored rows.

    With ``by_month``, the table needs a ``date`` column and can later be read by
    date range without touching other months.
    """
    pub = Publication(df.sparkSession, dataset_root(df.sparkSession, name))
    version = pub.begin()
    path = pub.dataset_path(version, name)
    if by_month:
        write_by_month(df, path)
    else:
        df.write.parquet(path)
    pub.commit(version, name)
    return _stored_rows(df.sparkSession, path, df.schema)


def read_dataset(spark: SparkSession, name: str, start=None, end=None) -> DataFrame:
    """The latest committed version of a named dataset, optionally a date range of a fact."""
    pub = Publication(spark, dataset_root(spark, name))
    version = pub.latest()
    if version is None:
        raise FileNotFoundError(f"no stored dataset {name!r}")
    path = pub.dataset_path(version, name)
    schema = spark.read.parquet(path).drop(MONTH_COLUMN).schema
    if start is None and end is None:
        return _stored_rows(spark, path, schema)
    return read_by_month(spark, path, schema, start, end)


def _stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
