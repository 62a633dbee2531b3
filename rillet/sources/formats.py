"""Reading landed files of any format: by their extension, or by trying one reader after another."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pandas as pd
import yaml
from pyspark.sql import DataFrame, functions as F

from rillet.functions.json_text import AS_WRITTEN, Number, compact
from rillet.session import ship_package
from rillet.sources.landed import BOM, split_json_documents

DELIMITERS = ",;|"


def _text(value: object) -> str | None:
    """A field's value as text: strings as they are, other scalars as written, nested values as compact JSON."""
    return value if value is None or type(value) is str else compact(value)


def read_json(content: str) -> list[dict[str, str | None]]:
    """The elements of all top-level arrays, or the one value; a value that is no object is named ``value``."""
    elements = [e for document in split_json_documents(content, **AS_WRITTEN) for e in (document if isinstance(document, list) else [document])]
    return [{name: _text(v) for name, v in (e if isinstance(e, dict) else {"value": e}).items()} for e in elements]


def read_csv(content: str) -> list[dict[str, str | None]]:
    """Delimited records of equal width, at least two fields. The delimiter is the one that gives the first record most.

    The first record names the fields if none of its own is empty or begins with a digit; else they are ``c1``, ``c2``...
    """
    csv.field_size_limit(2**31 - 1)  # fields may be as long as their file

    def records(delimiter: str) -> Iterator[list[str]]:
        return (record for record in csv.reader(io.StringIO(content, newline=""), delimiter=delimiter) if record)

    rows = list(records(max(DELIMITERS, key=lambda delimiter: len(next(records(delimiter), [])))))
    if not rows or len(rows[0]) < 2 or any(len(row) != len(rows[0]) for row in rows):
        raise ValueError("no delimited records of equal width")
    if all(field.strip() and not field.strip()[0].isdigit() for field in rows[0]):
        names = rows.pop(0)
    else:
        names = [f"c{k}" for k in range(1, len(rows[0]) + 1)]
    return [dict(zip(names, row)) for row in rows]


def read_yaml(content: str) -> list[dict[str, str | None]]:
    """The one mapping that the file holds."""
    def value(node: yaml.Node) -> object:
        if isinstance(node, yaml.MappingNode):
            return {str(value(k)): value(v) for k, v in node.value}
        if isinstance(node, yaml.SequenceNode):
            return [value(item) for item in node.value]
        kind = node.tag.rpartition(":")[2]
        return None if kind == "null" else Number(node.value) if kind in ("bool", "int", "float") else node.value

    document = yaml.compose(content, Loader=yaml.SafeLoader)
    if not isinstance(document, yaml.MappingNode):
        raise ValueError("no mapping")
    return [{name: _text(v) for name, v in value(document).items()}]


#: In the order in which they are tried.
READERS: dict[str, Callable[[str], list[dict[str, str | None]]]] = {"json": read_json, "csv": read_csv, "yaml": read_yaml}


def read_any(file_name: str, content: str) -> tuple[str | None, list[dict[str, str | None]]]:
    """The format that a file reads as, its extension's first, and its records; no format if no reader accepts it."""
    extension = file_name.rpartition(".")[2].lower()
    for name in sorted(READERS, key=lambda name: name != extension):
        try:
            return name, READERS[name](content)
        except (ValueError, RecursionError, csv.Error, yaml.YAMLError):
            continue
    return None, []


def read_files(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The records of ``(file_id, file_name, content)`` rows, and the files that no reader accepts.

    A record is ``(file_id, entity, format, record_index, fields)``; its entity is the file name up to the first ``_`` or
    ``.``, and each entity has its own folder below ``folder``. Empty files have no records.
    """
    names = ["file_id", "file_name", "entity", "format", "record_index", "fields"]
    schema = "file_id long, file_name string, entity string, format string, record_index int, fields map<string,string>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_id, name, entity, content in batch.itertuples(index=False):
                content = (content or "").removeprefix(BOM)
                if not content.strip():
                    continue
                kind, records = read_any(name, content)
                if kind is None:
                    rows.append((file_id, name, entity, None, None, None))
                rows.extend((file_id, name, entity, kind, k, record) for k, record in enumerate(records))
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"record_index": "Int32"})

    ship_package(files.sparkSession)
    read = files.select("file_id", "file_name", F.regexp_extract("file_name", r"^[^_.]*", 0).alias("entity"), "content").mapInPandas(run, schema)
    read.withColumn("place", F.col("entity")).write.partitionBy("place").parquet(folder)
    stored = files.sparkSession.read.schema(schema).parquet(folder)
    return stored.where("format is not null").drop("file_name", "place"), stored.where("format is null").select("file_id", "file_name")
