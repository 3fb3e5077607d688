"""Workspace file formats. Each is read and written in parallel across multiple files.

`load` preserves any partition columns that Spark discovers from folder names.
"""

import csv
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    regexp_extract,
    struct,
    to_json,
)
from pyspark.sql.types import StringType, StructField, StructType

from stationflow.schemas import column_types

# JSON documents and quoted CSV files are not splittable, so limit the size of output files.
JSON_FILE_BYTES = 8 * 1024 * 1024
CSV_FILE_ROWS = 100_000

# Spark reads "" as null unless `nullValue` is set to something else. This sentinel appears in no file.
_CSV_NULL = uuid.uuid4().hex


class Format(Protocol):
    """Interface for reading and writing files with a given `schema`."""

    schema: str

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame: ...

    def save(self, rows: DataFrame, folder: str) -> None: ...


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"cast(NULL AS {dtype}) AS {name}"
        for name, dtype in column_types(schema).items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def _with_alias_columns(schema: str, aliases: Mapping[str, str]) -> str:
    return ", ".join(
        [
            schema,
            *[
                f"`{alias}` {column_types(schema)[name]}"
                for name, alias in aliases.items()
            ],
        ]
    )


def _merge_aliases(rows: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    if not aliases:
        return rows
    coalesced_columns = {name: coalesce(name, alias) for name, alias in aliases.items()}
    return rows.withColumns(coalesced_columns).drop(*aliases.values())


@dataclass(frozen=True)
class Parquet:
    """Parquet files partitioned by `partition_by`. `aliases` maps columns to alternative names accepted on read."""

    schema: str
    partition_by: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        df = reader.schema(_with_alias_columns(self.schema, self.aliases)).parquet(
            *paths
        )
        return _merge_aliases(df, self.aliases)

    def save(self, rows: DataFrame, folder: str) -> None:
        rows.write.partitionBy(*self.partition_by).parquet(folder)


@dataclass(frozen=True)
class JsonArrays:
    """Files that each hold one JSON array with an object per row."""

    schema: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        reader = reader.schema(_with_alias_columns(self.schema, self.aliases))
        return _merge_aliases(
            reader.json(paths, multiLine=True, mode="FAILFAST"), self.aliases
        )

    def save(self, rows: DataFrame, folder: str) -> None:
        _save_json_documents(rows, to_json(struct("*")), "[]", folder)


@dataclass(frozen=True)
class JsonObjects:
    """Files that each hold one JSON object. Each row contains a key and its value as a JSON string."""

    schema: str

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        documents_df = reader.text(paths, wholetext=True)
        entries = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
        return documents_df.select(
            explode(entries).alias(*column_types(self.schema)), "*"
        ).drop("value")

    def save(self, rows: DataFrame, folder: str) -> None:
        key, value = column_types(self.schema)
        _save_json_documents(
            rows,
            concat_ws(": ", to_json(col(key).cast("variant")), value),
            "{}",
            folder,
        )


def _save_json_documents(
    rows: DataFrame, element: Column, brackets: str, folder: str
) -> None:
    opening, closing = brackets

    def build_document(elements: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"value": [opening + ",\n".join(elements) + closing]})

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements, buffered_bytes = [], 0
        for batch in batches:
            elements += batch.column(0).to_pylist()
            buffered_bytes += batch.nbytes
            if buffered_bytes >= JSON_FILE_BYTES:
                yield build_document(elements)
                elements, buffered_bytes = [], 0
        if elements:
            yield build_document(elements)

    documents_df = rows.select(element.alias("value")).mapInArrow(
        iter_documents, "value string"
    )
    documents_df.write.option("maxRecordsPerFile", 1).text(folder)


@dataclass(frozen=True)
class JsonLines:
    """Files with one JSON object per line."""

    schema: str

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.schema(self.schema).json(paths, mode="FAILFAST")

    def save(self, rows: DataFrame, folder: str) -> None:
        rows.write.json(folder)


@dataclass(frozen=True)
class Csv:
    """CSV files with a header. Column order may differ between files.

    Round trips preserve surrounding whitespace, line breaks and the distinction between empty strings and nulls.
    """

    schema: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        header = regexp_extract("value", r"\A\uFEFF?\s*([^\r\n]*)", 1).alias("header")
        headers_df = (
            reader.text(paths, wholetext=True)
            .select(header, "_metadata.file_path")
            .filter("header != ''")
        )
        layouts = headers_df.groupBy("header").agg(collect_list("file_path")).collect()
        dfs = [
            self._typed(reader, paths, header, files if len(layouts) > 1 else None)
            for header, files in layouts
        ]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return (
            reduce(union, dfs) if dfs else no_rows(headers_df.sparkSession, self.schema)
        )

    def _typed(
        self,
        reader: DataFrameReader,
        paths: list[str],
        header: str,
        files: list[str] | None,
    ) -> DataFrame:
        """Read `files` that share a header as strings, then cast by name, since Spark applies schemas by position."""
        raw_schema = StructType(
            [StructField(name, StringType()) for name in next(csv.reader([header]))]
        )
        raw_df = reader.csv(
            paths,
            raw_schema,
            header=True,
            multiLine=True,
            escape='"',
            nullValue=_CSV_NULL,
        )
        raw_df = (
            raw_df.filter(col("_metadata.file_path").isin(files)) if files else raw_df
        )
        df = raw_df.withColumnsRenamed(
            {alias: name for name, alias in self.aliases.items()}
        )
        return df.withColumns(
            {
                name: col(name).cast(dtype)
                for name, dtype in column_types(self.schema).items()
            }
        )

    def save(self, rows: DataFrame, folder: str) -> None:
        rows.write.option("maxRecordsPerFile", CSV_FILE_ROWS).csv(
            folder,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


@dataclass(frozen=True)
class TextLines:
    """Text files with one value per line."""

    schema: str

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.schema(self.schema).text(paths)

    def save(self, rows: DataFrame, folder: str) -> None:
        rows.write.text(folder)
