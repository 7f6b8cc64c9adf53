"""Versioned file exports for dashboard tools.

Each export is a numbered folder with one subfolder per table, and is committed by writing its
manifest::

    <target>/export-000002/<table>/part-*.csv
    <target>/export-000002/manifest.json

The latest committed export atomically supersedes all earlier ones. Dashboards therefore never read
a partially written table or a mix of two exports, and the previous export stays current if a new
one fails.
"""

import json
import os
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from credlens.execution.tasks import run_concurrently
from credlens.sources.storage import Location

# RFC 4180 with whitespace preserved. Null is written as an empty field, the empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "parquet": {}}

# The CSV reader always parses an empty field as null. Setting nullValue to a sentinel that never
# occurs in the data prevents it from also parsing "" as null.
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid4().hex},
    "parquet": {},
}

FORMATS = tuple(_WRITE_OPTIONS)

_EXPORT_DIR_GLOB = "export-" + "[0-9]" * 6


class ExportFolder:
    """Versioned exports in a target folder. Table lookups read the latest committed export."""

    def __init__(self, spark: SparkSession, target: str | os.PathLike) -> None:
        self._spark = spark
        self._target = Location(spark, target)

    def replace(self, tables: Mapping[str, DataFrame], file_format: str = "csv") -> str:
        """Write and commit the tables as a new export, and return its folder URI."""
        if file_format not in FORMATS:
            raise ValueError(
                f"the format must be one of {FORMATS}, not {file_format!r}"
            )
        existing_dirs = self._target.glob(_EXPORT_DIR_GLOB)
        next_version = (
            int(existing_dirs[-1].rpartition("-")[2]) + 1 if existing_dirs else 1
        )
        export = self._target / f"export-{next_version:06d}"

        def write_table(name: str) -> None:
            options = _WRITE_OPTIONS[file_format]
            tables[name].write.format(file_format).options(**options).save(
                f"{export.uri}/{name}"
            )

        run_concurrently(self._spark, write_table, tables)
        schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
        manifest = json.dumps({"format": file_format, "schemas": schemas}, indent=1)
        (export / "manifest.json").publish_text(
            manifest, draft=export / "_manifest-draft"
        )
        return export.uri

    def finished(self) -> list[str]:
        """List committed export folders. The last is current; earlier ones may be deleted."""
        return [
            path.rpartition("/")[0]
            for path in self._target.glob(f"{_EXPORT_DIR_GLOB}/manifest.json")
        ]

    def __getitem__(self, name: str) -> DataFrame:
        exports = self.finished()
        if not exports:
            raise FileNotFoundError(f"no finished export in {self._target.uri}")
        manifest = json.loads(
            Location(self._spark, f"{exports[-1]}/manifest.json").read_text()
        )
        return (
            self._spark.read.format(manifest["format"])
            .options(**_READ_OPTIONS[manifest["format"]])
            .schema(StructType.fromJson(manifest["schemas"][name]))
            .load(f"{exports[-1]}/{name}")
        )
