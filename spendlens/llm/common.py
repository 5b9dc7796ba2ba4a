"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.tables import new_run_dir, table_path

#: One or more characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a directory of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared directory and read it from there.

    This cuts the lineage, and Spark then knows the table's size when it plans a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, name: str = "doc") -> DataFrame:
    """All columns as one struct, so that none of them can clash with an operator's own columns."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name))


def replaced(df: DataFrame, names: Sequence[str], struct: str = "doc") -> DataFrame:
    """Unpack ``struct`` and put ``names`` behind its columns; they replace columns of the same name."""
    fields = [f for f in df.schema[struct].dataType.fieldNames() if f.lower() not in {n.lower() for n in names}]
    return df.select(*[F.col(struct)[f].alias(f) for f in fields], *names)


def text_blocks(texts: Iterable[str | None], max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of UTF-8 texts of about ``max_bytes``: (index of the first, texts).

    A null text counts as empty. One text is never cut, so a longer one is a run of its own.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if run and size + len(data) > max_bytes:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
