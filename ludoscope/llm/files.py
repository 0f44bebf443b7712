"""Files in any store that a path or address can name."""

from __future__ import annotations

import os

import pyarrow.fs
from pyspark.sql import DataFrame

from ludoscope.session import run_dir


def open_file(path: str, mode: str):
    """Open a file for reading (``r``) or writing (``w``, folders are made) as bytes."""
    files, name = pyarrow.fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))
    if mode == "r":
        return files.open_input_file(name)
    files.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(name, compression=None)


def read_file(path: str) -> bytes:
    with open_file(path, "r") as source:
        return source.read()


def store(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read from there.

    Cuts lineage as ``checkpoint`` does.  Better for small tables in loops: Spark
    knows their size, and the filters of earlier rounds do not burden its
    planning.  The tables stay until the shared folder is cleared.
    """
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
