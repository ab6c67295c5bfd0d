"""Input feed definitions and schemas for a web shop.

Two column names have the same meaning throughout the library. ``seq`` is a row's arrival sequence number, unique
within its feed and never null. ``ts`` is its event time according to the producer's clock.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps a declared type to the stored types that the Parquet reader can losslessly convert to it.
_READABLE_AS = {
    "bigint": {"int", "smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has an incompatible type."""


@dataclass(frozen=True)
class Feed:
    """A named Parquet input. ``schema`` is a DDL string; any extra stored columns are ignored."""

    name: str
    schema: str

    @property
    def is_numbered(self) -> bool:
        """Whether the feed's rows have arrival sequence numbers."""
        return self.schema.startswith("seq ")

    def path_in(self, data_dir: str) -> str:
        """Return the path of this feed's table under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def stored_in(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed's historical data from ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Validate the schema of the table at ``path`` and read it."""
        self.check(spark, path)
        return spark.read.schema(self.schema).parquet(path)

    def check(self, spark: SparkSession, path: str) -> None:
        """Raise if the table's schema is incompatible. Otherwise, a missing column would be read as nulls."""
        if mismatches := _find_schema_mismatches(
            StructType.fromDDL(self.schema), spark.read.parquet(path).schema
        ):
            raise SchemaMismatchError(
                f"{path} does not hold {self.name}: {'; '.join(mismatches)}"
            )

    def check_files(self, rows: DataFrame, file_uri: str) -> None:
        """Raise if any source file listed in the ``file_uri`` column is missing a declared column.

        Only files with an all-null column need to be opened. Type mismatches fail the read itself.
        """
        non_null_counts = array(*map(count, StructType.fromDDL(self.schema).names))
        files_to_check = (
            rows.groupBy(file_uri)
            .agg(array_min(non_null_counts).alias("filled"))
            .where("filled = 0")
        )
        for uri, _ in files_to_check.collect():
            self.check(rows.sparkSession, unquote(uri))


PAGE_VIEWS = Feed(
    "page_views",
    "seq bigint, user_id string, url string, ts timestamp, arrived_at timestamp",
)
CLICK_LINES = Feed("click_lines", "seq bigint, line string")
TEXT_LINES = Feed("text_lines", "line string")
LOGIN_EVENTS = Feed(
    "login_events",
    "seq bigint, user_id string, ip string, event_type string, ts timestamp",
)
ORDER_EVENTS = Feed(
    "order_events",
    "seq bigint, user_id string, order_id string, event_type string, ts timestamp",
)
APP_PAYMENTS = Feed(
    "app_payments", "seq bigint, order_id string, channel string, ts timestamp"
)
PROVIDER_PAYMENTS = Feed(
    "provider_payments",
    "seq bigint, order_id string, channel string, status string, ts timestamp",
)
USER_ACTIONS = Feed(
    "user_actions", "seq bigint, user_id string, action string, ts timestamp"
)
PRICE_OFFERS = Feed(
    "price_offers", "seq bigint, sku string, price_cents int, seller string"
)
ACTION_RULES = Feed(
    "action_rules",
    "rule_id bigint, action1 string, action2 string, effective_ts timestamp",
)
LOGIN_TRANSITIONS = Feed(
    "login_transitions",
    "transition_id bigint, machine string, from_state string, symbol string, to_state string",
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 text files in a folder into a ``line`` column."""
    return spark.read.text(folder, recursiveFileLookup=True).toDF("line")


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame, such as a list of rules, whose exact size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _find_schema_mismatches(
    expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_READABLE_AS.get(expected_type, ()),
        }:
            mismatches.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches
