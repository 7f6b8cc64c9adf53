"""Explicit schemas for the stored tables. Schema inference is never used."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Tables(Protocol):
    """Interface for looking up tables by name, such as a warehouse, table folder or dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class ChildTable:
    """A child table for one of a device's five array fields, with one row per element.

    ``name`` is both the table name and the key in a device file. ``count_table`` stores the row
    count per record in ``count_column``.
    """

    name: str
    value_column: str
    count_table: str
    count_column: str

    @property
    def schema(self) -> StructType:
        return _schema(
            id=LongType(), record_id=LongType(), **{self.value_column: StringType()}
        )


PASSWORDS = ChildTable("passwords", "password", "agg_passwords", "password_count")
DOMAINS = ChildTable("domain_names", "domain", "agg_domains", "domain_count")
SERVICES = ChildTable("services", "service_url", "agg_services", "service_count")
USERNAMES = ChildTable("usernames", "username", "agg_usernames", "username_count")
EMAILS = ChildTable("email_addresses", "email", "agg_emails", "email_count")

CHILD_TABLES = (PASSWORDS, DOMAINS, SERVICES, USERNAMES, EMAILS)
COUNT_COLUMNS = tuple(child.count_column for child in CHILD_TABLES)

RECORDS = "records"
LEDGER = "processed_files"

# Base tables containing device data.
DATA_TABLES = (RECORDS, *(child.name for child in CHILD_TABLES))

# The seven tables populated by an import.
BASE_SCHEMAS = {
    RECORDS: _schema(
        id=LongType(),
        device_ip_addr=StringType(),
        timestamp=DateType(),
        country=StringType(),
        keyboard=StringType(),
    ),
    **{child.name: child.schema for child in CHILD_TABLES},
    LEDGER: _schema(
        filename=StringType(),
        processed_at=TimestampType(),
        success=BooleanType(),
        error_msg=StringType(),
    ),
}

RECORD_COLUMNS = tuple(BASE_SCHEMAS[RECORDS].names)

# User-supplied tables, in addition to the imported ones.
INPUT_SCHEMAS = {
    "device_files": _schema(
        filename=StringType(), modified_at=TimestampType(), content=BinaryType()
    ),
    "deletion_requests": _schema(record_id=LongType(), requested_at=TimestampType()),
    "watchlist": _schema(watch_id=LongType(), kind=StringType(), term=StringType()),
    "countries": _schema(alpha_2=StringType(), country_name=StringType()),
    "ecosystem_domains": _schema(base_domain=StringType(), ecosystem=StringType()),
}

SCHEMAS = BASE_SCHEMAS | INPUT_SCHEMAS
