"""File sources and sinks: review CSV, the clean table, model-run metrics.

CSV is read with a declared schema, never inferred: inference costs an extra pass
over the data and can change types from one file to the next.  Quoted fields may
hold commas, doubled quotes and newlines, so files are read whole
(``multiLine``); parallelism then comes from having many files, and the CPU-heavy
cleaning that follows is spread over all cores (see ``tables.spread``).
"""

from __future__ import annotations

import csv
import functools
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MODEL_RUNS, RAW_REQUIRED, RAW_REVIEWS
from .tables import spread


# Timestamps in metric files keep their microseconds.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Files whose header lines are read at the same time.
HEADER_READERS = 64
# Most rows of a written CSV file, since one task reads a file whole.
CSV_ROWS_PER_FILE = 200_000


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str | None) -> bool:
    if not path:
        return False
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or a folder holding at least one visible file."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def csv_reader(spark: SparkSession):
    return (spark.read.option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The data files under ``path`` by their own header line; files without any content are left out.

    Spark lists the files; many are open at once, since most of the time goes into waiting for storage.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    as_path, buffered, decoded = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader

    def first_line(name: str) -> str | None:
        file = as_path(name)
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        reader = buffered(decoded(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    names = [unquote(n) for n in spark.read.option("recursiveFileLookup", True).text(path).inputFiles()]
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for name, line in zip(names, pool.map(first_line, names), strict=True):
            if line is not None:
                found.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]), [])), []).append(name)
    return found


def read_reviews_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_REVIEWS,
                     required: list[str] = RAW_REQUIRED) -> DataFrame:
    """Raw review CSV files with a header, typed by the declared schema (matched by column name).

    Each file's columns are read by its own header, so files may order them differently.
    Fails when the path holds no files or any file lacks a required column; optional
    columns are null in files without them, and left out when no file has them.
    """
    headers = csv_headers(spark, path) if has_data_files(spark, path) else {}
    if not headers:
        raise FileNotFoundError(f"no review CSV files under {path}")
    for names, paths in headers.items():
        if missing := [c for c in required if c not in names]:
            raise ValueError(f"review CSV lacks required columns: {', '.join(missing)} (in {paths[0]})")
    present = {n for names in headers for n in names}
    parts = []
    for names, paths in headers.items():
        # Every column is read as text, then cast by name to its declared type.
        text = csv_reader(spark).schema(T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])) \
            .csv(paths)
        parts.append(text.select(*[(F.col(f"c{names.index(f.name)}") if f.name in names else F.lit(None))
                                   .cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]))
    return functools.reduce(DataFrame.unionByName, parts)


def write_reviews_csv(df: DataFrame, path: str, files: int | None = None,
                      rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write reviews as CSV with a header, every field quoted and quotes doubled.

    A small table is spread over ``files`` files; a large one gets as many as its size needs.
    """
    out = df if files is None else spread(df, files)
    (out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).option("header", True).option("quoteAll", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_clean_or_raw(spark: SparkSession, clean_path: str | None, csv_path: str | None) -> DataFrame:
    """Dashboard input: the clean table if present, else raw CSV, else an empty table; one schema."""
    cols = [("tweet_id", T.LongType()), ("airline", T.StringType()), ("text", T.StringType()),
            ("airline_sentiment", T.StringType()), ("negativereason", T.StringType())]
    if exists(spark, clean_path) and has_data_files(spark, clean_path):
        c = spark.read.parquet(clean_path)
        return c.select(F.col("tweet_id").cast("bigint"), F.col("airline_clean").alias("airline"),
                        F.col("clean_text").alias("text"), "airline_sentiment",
                        F.col("negativereason_clean").alias("negativereason"))
    if exists(spark, csv_path) and has_data_files(spark, csv_path):
        r = read_reviews_csv(spark, csv_path)
        return r.select(*[(F.col(n) if n in r.columns else F.lit(None)).cast(t).alias(n) for n, t in cols])
    return spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in cols]))


def write_metrics(df: DataFrame, csv_path: str, json_path: str) -> None:
    """Publish a small metrics table as one CSV file with a header and as JSON lines."""
    one = df.coalesce(1)
    one.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False) \
       .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", TIMESTAMPS).csv(csv_path)
    one.write.mode("overwrite").option("timestampFormat", TIMESTAMPS).json(json_path)


def read_metrics_json(spark: SparkSession, path: str, schema: T.StructType = MODEL_RUNS) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMPS).json(path)


def read_metrics_csv(spark: SparkSession, path: str, schema: T.StructType = MODEL_RUNS) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("timestampFormat", TIMESTAMPS).csv(path)


def read_run_metrics(spark: SparkSession, summary_path: str | None, per_model_paths: list[str],
                     schema: T.StructType = MODEL_RUNS) -> DataFrame:
    """The summary file if present, else the union by name of whichever per-model files exist."""
    if exists(spark, summary_path):
        return read_metrics_json(spark, summary_path, schema)
    parts = [read_metrics_json(spark, p, schema) for p in per_model_paths if exists(spark, p)]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
