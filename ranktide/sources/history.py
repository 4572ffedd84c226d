"""The history table, which stores every loaded ranking entry in ORC files partitioned by run hour."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ranktide.functions.times import hour_key
from ranktide.schemas import HISTORY, RUN_KEY
from ranktide.sources.folders import SharedPath
from ranktide.sources.hourly_table import HOUR_KEY, UNNAMED_HOUR, HourlyTable, hours_of

# Table property set once the partitions that existed when the table was created are registered in the catalog.
_PARTITIONS_REGISTERED_KEY = "ranktide.partitions_registered"


class HistoryTable(HourlyTable):
    """A path-based history table, keyed by run."""

    def __init__(self, location: SharedPath, schema: str = HISTORY):
        super().__init__(location, schema, key=RUN_KEY, file_format="orc")

    def load(self, snapshots: DataFrame, skip_loaded: bool = True) -> None:
        """Append snapshots, skipping runs that are already loaded unless ``skip_loaded`` is False."""
        (self.append_new if skip_loaded else self.append)(snapshots, nested="entries")

    def import_rows(self, rows: DataFrame) -> None:
        """Import rows from another history table unchanged.

        An imported row's partition may not match its run hour. Such partitions are recorded in a manifest
        and included in later run lookups.
        """
        bounds = rows.groupBy(HOUR_KEY).agg(
            F.min("run_ts").alias("first"), F.max("run_ts").alias("last")
        )
        min_mismatch, max_mismatch = (
            hour_key(col(bound)) != col(HOUR_KEY) for bound in ("first", "last")
        )
        mismatched_hours = hours_of(bounds.where(min_mismatch | max_mismatch))
        if mismatched_hours != []:
            (self.location / "_mixed").unique_child("hours").write_text(
                json.dumps(mismatched_hours)
            )
        self.append(rows)

    def hours_holding(self, rows: DataFrame) -> list[str] | None:
        self._finish_rewrite()
        hours = rows.select(HOUR_KEY)
        for manifest in (self.location / "_mixed").children():
            if manifest.name.startswith("hours"):
                matched_rows = self.read(json.loads(manifest.read_text())).join(
                    rows, list(RUN_KEY), "left_semi"
                )
                hours = hours.union(matched_rows.select(HOUR_KEY))
        return hours_of(hours)


class CatalogHistoryTable(HistoryTable):
    """A history table registered as an external table in the session catalog, so it can be queried with SQL.

    Each write registers only its own partitions, before writing any data. An interrupted write can leave a
    partition empty, but never unregistered.
    """

    def __init__(self, name: str, location: SharedPath):
        super().__init__(location)
        self.name = name

    @classmethod
    def open(
        cls, name: str, warehouse: SharedPath, create: bool = True
    ) -> CatalogHistoryTable:
        """Open ``database.table``, creating the database and table under ``warehouse`` if not in the catalog.

        If ``create`` is False, the table directory must exist, so a mistyped name is not treated as an empty table.
        """
        name_match = re.fullmatch(r"(\w+)\.(\w+)", name)
        if not name_match:
            raise ValueError(
                f"expected a table name of the form database.table, not {name!r}"
            )
        spark = warehouse.spark
        if not spark.catalog.tableExists(name):
            database, table = name_match.groups()
            table_dir = warehouse / f"{database}.db" / table
            if not create and not table_dir.exists():
                raise FileNotFoundError(
                    f"{name} is neither in the catalog nor at {table_dir}"
                )
            table_dir.make_folder()
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_path_to_sql_literal(table_dir.parent)}"
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({HISTORY}) USING ORC "
                f"PARTITIONED BY ({HOUR_KEY}) LOCATION {_path_to_sql_literal(table_dir)}"
            )
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        if metadata.get("provider", "").lower() != "orc" or metadata.get(
            "partition_columns"
        ) != [HOUR_KEY]:
            raise ValueError(f"{name} is not an ORC table partitioned by {HOUR_KEY}")
        if _PARTITIONS_REGISTERED_KEY not in metadata.get("table_properties", {}):
            spark.catalog.recoverPartitions(name)
            spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('{_PARTITIONS_REGISTERED_KEY}' = 'true')"
            )
        return cls(name, SharedPath(spark, metadata["location"]))

    def readable_name(self) -> str:
        """Return the table name for SQL reads. Raise if a rewrite is pending, as SQL could silently miss partitions."""
        if self._pending.exists():
            raise RuntimeError(
                f"a rewrite of {self.name} is unfinished; the next job that writes to it completes it"
            )
        return self.name

    def append(self, rows: DataFrame, nested: str | None = None) -> None:
        self._finish_rewrite()
        self._expect(
            [row[HOUR_KEY] for row in rows.select(HOUR_KEY).distinct().collect()]
        )
        super().append(rows, nested)

    def append_new(self, rows: DataFrame, nested: str | None = None) -> None:
        hours = self.hours_holding(rows)
        if hours is None:
            self.append(self.absent_from(rows, hours), nested)
        else:
            self._expect(hours)
            super().append(self.absent_from(rows, hours), nested)

    def _expect(self, hours: Sequence[str]) -> None:
        if hours:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, hours))}"
            )

    def _forget(self, hours: Sequence[str]) -> None:
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not external, so the catalog would delete the files of its partitions"
            )
        if hours:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_partition_spec, hours))}"
            )

    def _changed(self) -> None:
        self.spark.catalog.refreshTable(self.name)


def _partition_spec(hour: str) -> str:
    return f"PARTITION ({HOUR_KEY} = {_quote_sql_string(hour or UNNAMED_HOUR)})"


def _path_to_sql_literal(path: SharedPath) -> str:
    """Quote the absolute ``path`` as a SQL literal. The catalog would resolve a relative one against its warehouse."""
    return _quote_sql_string(str(path.absolute()))


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
