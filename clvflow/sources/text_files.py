"""Delimited text exports with a header row as sources.

An empty field is NULL and a quoted empty one is empty text. Quotes inside values are
doubled, and values may hold delimiters and line breaks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvflow.sources.tables import Sources


@dataclass(frozen=True)
class TextSources(Sources):
    """Each source is a file or folder ``<name>.csv`` under ``root``; columns are found by their header."""

    fmt: str = "csv"
    delimiter: str = ","

    def stored(self, name: str) -> DataFrame:
        # Stands for quoted empty fields while reading; in no value.
        empty = f"empty-{uuid.uuid4()}"
        reader = self.spark.read.options(
            header=True, sep=self.delimiter, quote='"', escape='"', multiLine=True, emptyValue=empty, enforceSchema=False
        )
        rows = reader.options(**dict(self.options)).csv(f"{self.root}/{name}.{self.fmt}")
        return rows.select(*[F.when(F.col(f"`{c}`") == empty, "").otherwise(F.col(f"`{c}`")).alias(c) for c in rows.columns])
