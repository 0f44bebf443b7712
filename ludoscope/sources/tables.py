"""Readers for the raw input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoscope.sources.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference pass)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """``line_no, line`` of a text export (gzip or plain, by extension).

    ``line_no`` increases with the position in the input (file order, then
    line order); it is unique but not contiguous across files.  A gzip file
    cannot be split, so it arrives in one partition; its lines are numbered there
    and then spread over ``partitions`` tasks, in which they are parsed.
    """
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line")).repartition(parts))


def parse_json_lines(lines: DataFrame, name: str) -> DataFrame:
    """Lines of ``read_lines`` with ``record``, in the declared shape of a raw table.

    ``record`` is null for a line that is no JSON object.  A field of another type is null
    in its record, and so is a bare ``NaN``, which means that the value is missing.
    """
    fields = T.StructType([f for f in RAW_SCHEMAS[name] if f.name != "line_no"])
    # A reading that asks for no field fails only where the line is no object.
    sound = F.from_json("line", "_bad string", {"columnNameOfCorruptRecord": "_bad"})
    parsed = F.from_json("line", fields)
    present = lambda text: F.nullif(text, F.lit('"NaN"'))  # how Spark reads a bare NaN; "NaN" stays text
    kinds = {"string": present, "array<string>": lambda texts: F.transform(texts, present)}
    clean = F.struct(*[kinds.get(f.dataType.simpleString(), lambda value: value)(parsed[f.name]).alias(f.name)
                       for f in fields])
    return lines.withColumn("record", F.when(sound.isNotNull() & sound["_bad"].isNull()
                                             & F.col("line").rlike(r"(?s)^\s*\{.*\}\s*$"), clean))


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of a JSON-lines export as a raw table, numbered in file order."""
    parsed = parse_json_lines(read_lines(spark, path), name).where("record is not null")
    return parsed.select("line_no", "record.*")


def read_literal_text(spark: SparkSession, path: str, source: str, partitions: int | None = None) -> DataFrame:
    """A text export whose lines are Python literals, ready for ``literal.parse_lines``.

    Blank lines are kept, to be rejected and reported like any other bad line.
    """
    return read_lines(spark, path, partitions).select(
        "line_no", F.lit(source).alias("source"), F.lit(None).cast("timestamp_ntz").alias("received_at"), "line")


def scan_table(spark: SparkSession, path: str, columns=None, where=None) -> DataFrame:
    """Read a stored Parquet table with an optional projection and predicate.

    Both reach the Parquet scan (``ReadSchema`` and ``PushedFilters``).
    """
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


class RawInputs:
    """Lazily read raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def game_catalog(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "game_catalog")

    @cached_property
    def user_reviews(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "user_reviews")

    @cached_property
    def user_libraries(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "user_libraries")

    @cached_property
    def literal_lines(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "literal_lines")

    @cached_property
    def sentiment_lexicon(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "sentiment_lexicon")

    @cached_property
    def stop_words(self) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "stop_words")
