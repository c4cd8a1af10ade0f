"""Removal of lines that many documents repeat.

Line counts live in levelled sorted runs, as in a log-structured table: each
batch of documents is counted, what earlier batches already settled as common
is left out by a merge anti-join, and the rest is written as a sorted run.
When a level holds ``fanout`` runs they are merged into one run of the next
level, and keys that have reached the limit move to the common run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from rareline.llm.texts import row_key
from rareline.sources.storage import materialize
from rareline.sources.tables import load_table


def _key(line: bytes) -> bytes:
    """What a line counts as: ASCII white space stripped, A-Z in lower case."""
    return line.strip().lower()


def _digest(key: bytes) -> bytes:
    import xxhash

    return xxhash.xxh3_128_digest(key)


@F.pandas_udf(ArrayType(BinaryType()))
def _line_digests(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda t: [_digest(k) for k in {_key(x) for x in (t or "").encode().split(b"\n")} if k])


@F.pandas_udf(StructType().add("text", StringType()).add("n_lines", LongType()).add("n_dropped", LongType()))
def _without(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, common, strict=True):
        lines = (text or "").encode().split(b"\n")
        drop = set(found) if found is not None else ()
        kept = [x for x in lines if not drop or not (k := _key(x)) or _digest(k) not in drop]
        rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


class LineRuns:
    """Document counts of lines, kept as levelled sorted runs in shared storage."""

    def __init__(self, min_documents: int, fanout: int = 3) -> None:
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.common: DataFrame | None = None

    def add(self, lines: DataFrame) -> None:
        """Counts a batch: one row per document and distinct ``line``."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        if self.common is not None:
            counts = counts.join(self.common, "line", "left_anti")
        self.levels[0].append(materialize(counts.sortWithinPartitions("line"), "line-run"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._compact(level)
            level += 1

    def _compact(self, level: int, last: bool = False) -> None:
        runs = [r for part in (self.levels if last else [self.levels[level]]) for r in part]
        merged = reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n").alias("n"))
        if not last:
            merged = materialize(merged.sortWithinPartitions("line"), "line-run")
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(merged.where(F.col("n") < self.min_documents))
            self.levels[level] = []
        settled = merged.where(F.col("n") >= self.min_documents).select("line")
        self.common = settled if self.common is None else self.common.unionByName(settled)

    def common_lines(self) -> DataFrame:
        """All lines counted in at least ``min_documents`` documents."""
        if any(self.levels):
            self._compact(0, last=True)
            self.levels = [[]]
            self.common = materialize(self.common.distinct(), "common-lines")
        return self.common


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, id_column: str = "doc_id", text_column: str = "text", batches: int = 4
) -> DataFrame:
    """Removes every line whose key at least ``min_documents`` rows contain.

    Returns the rows of ``docs`` with the text replaced by its other lines,
    joined by newlines, and the columns ``n_lines`` (before) and
    ``n_dropped``, which replace input columns of these names. A null or
    empty text is one empty line; blank lines stay. Each row counts as a
    document of its own, rows that repeat others included. ``batches`` sets
    how many parts the table is counted in and has no effect on the result.
    """
    keyed = docs.withColumn("__row", row_key(id_column, text_column))
    lines = materialize(
        keyed.select("__row", F.explode(_line_digests(F.col(text_column))).alias("line")), "document-lines"
    )
    runs = LineRuns(min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("__row"), F.lit(batches)) == batch))
    found = (
        lines.join(runs.common_lines(), "line", "left_semi").groupBy("__row").agg(F.collect_set("line").alias("__common"))
    )
    cleaned = keyed.join(found, "__row", "left").withColumn("__clean", _without(F.col(text_column), F.col("__common")))
    return cleaned.withColumns(
        {text_column: F.col("__clean.text"), "n_lines": F.col("__clean.n_lines"), "n_dropped": F.col("__clean.n_dropped")}
    ).drop("__row", "__common", "__clean")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share:
    line counts and the digest of the text that is left."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
