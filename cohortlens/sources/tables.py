"""The ten source tables and their declared schemas.

Tables are stored one Parquet dataset per table, ``<location>/<name>.parquet``.
``scan_table`` checks the stored schema against the declared one before it
reads, so a missing or mistyped column fails at once instead of reading as
NULL.  Reads go through ``spark.read.schema(...)`` so that column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", S), ("account_name", S), ("account_number", S),
        ("recurly_account_code", S), ("owner_id", S), ("industry_id", I),
        ("monthly_recurring_revenue", T.DecimalType(18, 4)), ("recurly_plan_code", S),
        ("customer_type", S), ("region", S), ("recurly_subscriber", S),
    ),
    "users": _schema(("user_id", S), ("user_name", S), ("user_role_id", S), ("is_active", B)),
    "team_members": _schema(
        ("team_member_id", S), ("account_id", S), ("user_id", S), ("team_member_role", S),
    ),
    "subscriptions": _schema(("subscription_id", S), ("account_id", S), ("account_code", S)),
    "billing_customers": _schema(
        ("customer_id", S), ("current_subscription_id", I),
        ("current_subscription_state_id", I), ("created_at", TS),
    ),
    "plans": _schema(("subscription_id", I), ("plan_code", S), ("plan_name", S)),
    "industries": _schema(("industry_id", I), ("industry_name", S)),
    "opportunities": _schema(
        ("opportunity_id", S), ("account_id", S), ("stage_name", S), ("opportunity_type", S),
        ("bookings_type", S), ("subscription_start_date", D), ("close_date", D),
        ("lost_reason", S), ("churn_category", S), ("amount", T.DoubleType()),
    ),
    "projects": _schema(
        ("account_id", S), ("admin_account_id", S), ("project_name", S),
        ("project_platforms", S), ("project_status", S), ("snippet_revision", L),
        ("js_file_size", L), ("include_geotargeting", B), ("include_jquery", B),
        ("usage_cumulative", L),
    ),
    "experiments": _schema(
        ("experiment_id", L), ("account_id", S), ("experiment_name", S), ("status", S),
        ("activation_mode", S), ("experiment_type", S), ("created_gae", TS),
        ("last_modified", TS), ("condition_id", L), ("audiences", S),
        ("editor_compatibility_mode", B), ("percentage_included", I),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type.

    Extra stored columns are allowed; they are never read.
    """
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


#: Files whose schema was found right: application, path, modification time.
_CHECKED: set[tuple[str, str, int]] = set()


def _files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The data files under ``path`` (file or folder), with modification times."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), int(status.getModificationTime())))
    return sorted(found)


def _footer_schema(spark: SparkSession, file: str) -> T.StructType:
    """The schema in one file's footer."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file), spark.sparkContext._jsc.hadoopConfiguration()
    )
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        message = reader.getFooter().getFileMetaData().getSchema()
    finally:
        reader.close()
    converter = jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf()
    )
    return T.StructType.fromJson(json.loads(converter.convert(message).json()))


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table by name with its declared schema.

    Rows and values come back exactly as stored: no trimming, case folding,
    deduplication or filtering.  Every file's schema is checked against the
    declared one, since a column missing from one file would read as NULL
    there.  That reads the footers only, several at a time and once per
    application and file version; the data scan itself is lazy.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLE_NAMES)}")
    path = table_path(location, name)
    declared = SCHEMAS[name]
    app = spark.sparkContext.applicationId
    fresh = [f for f in _files(spark, path) if (app, *f) not in _CHECKED]
    with ThreadPoolExecutor(16) as pool:
        for schema in pool.map(lambda f: _footer_schema(spark, f[0]), fresh):
            check_schema(name, schema, declared)
    _CHECKED.update((app, *f) for f in fresh)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The ten source tables of one location, each loaded on first use."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return scan_table(self.spark, self.location, "accounts")

    @cached_property
    def users(self) -> DataFrame:
        return scan_table(self.spark, self.location, "users")

    @cached_property
    def team_members(self) -> DataFrame:
        return scan_table(self.spark, self.location, "team_members")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return scan_table(self.spark, self.location, "subscriptions")

    @cached_property
    def billing_customers(self) -> DataFrame:
        return scan_table(self.spark, self.location, "billing_customers")

    @cached_property
    def plans(self) -> DataFrame:
        return scan_table(self.spark, self.location, "plans")

    @cached_property
    def industries(self) -> DataFrame:
        return scan_table(self.spark, self.location, "industries")

    @cached_property
    def opportunities(self) -> DataFrame:
        return scan_table(self.spark, self.location, "opportunities")

    @cached_property
    def projects(self) -> DataFrame:
        return scan_table(self.spark, self.location, "projects")

    @cached_property
    def experiments(self) -> DataFrame:
        return scan_table(self.spark, self.location, "experiments")


def load_tables(spark: SparkSession, location: str) -> Tables:
    """The source tables stored under ``location``."""
    return Tables(spark, location)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Tables backed by given DataFrames, e.g. rows built in memory."""
    t = Tables(spark, "<frames>")
    for name, df in frames.items():
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        t.__dict__[name] = df
    return t
