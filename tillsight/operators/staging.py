"""Parse raw CSV exports into staged lines, and transform staged lines into fact rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import to_staging_customer_id
from tillsight.operators.joins import broadcast_if_small
from tillsight.schemas import EXPORT_HEADER_MAPPING
from tillsight.session import run_concurrently
from tillsight.sources.scratch import materialize

LINE_COLUMNS = list(EXPORT_HEADER_MAPPING.values())
REQUIRED_FIELDS = ("stock_code", "quantity", "invoice_date", "price")
DEDUP_HASH_BUCKETS = 2**23

# Matches one field and its trailing comma: either quoted, with inner quotes doubled, or containing no quotes.
# Possessive quantifiers keep matching linear and avoid a stack overflow on long descriptions.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'

# Non-string fields, each mapped to (validation regex, data type, line status if the value is invalid).
_TYPED_FIELDS = {
    "quantity": (r"-?\d+", "int", "bad_quantity"),
    "invoice_date": (
        r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        "timestamp_ntz",
        "bad_date",
    ),
    "price": (r"-?\d{1,9}(\.\d{1,3})?", "decimal(12,3)", "bad_price"),
}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_text`` into a ``status`` and typed fields, which are null unless the status is ``ok``.

    Spark's CSV reader tolerates stray quotes and accepts several number and timestamp formats. Such input
    indicates a broken feed, so the fields are split and validated strictly instead.
    """
    raw_text = F.col("raw_text")
    tokenized = lines.withColumn(
        "fields",
        F.regexp_extract_all(
            F.concat(raw_text, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
        ),
    )
    is_well_formed = (F.size("fields") == len(LINE_COLUMNS)) & (
        F.array_join("fields", ",") == raw_text
    )
    unquoted = tokenized.withColumns(
        {
            name: _unquote_field(F.get("fields", index))
            for index, name in enumerate(LINE_COLUMNS)
        }
    )

    values = {name: F.col(name) for name in LINE_COLUMNS}
    status = F.when(raw_text.isNull() | (raw_text == ""), "blank").when(
        raw_text.startswith("Invoice,"), "header"
    )
    status = status.when(~is_well_formed, "malformed")
    for name, (pattern, data_type, error_status) in _TYPED_FIELDS.items():
        values[name] = F.when(
            F.col(name).rlike(rf"\A{pattern}\z"), F.col(name).try_cast(data_type)
        )
        status = status.when(
            F.col(name).isNotNull() & values[name].isNull(), error_status
        )
    parsed_columns = (
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in values.items()
    )
    return unquoted.withColumn("status", status.otherwise("ok")).select(
        *lines.columns, "status", *parsed_columns
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def _line_join_conditions(struct_column: str) -> list[Column]:
    return [F.col(name).eqNullSafe(F.col(struct_column)[name]) for name in LINE_COLUMNS]


def mark_redeliveries(
    staging: DataFrame, arrival_column: str = "loaded_at"
) -> DataFrame:
    """Add ``is_redelivery``, true if an identical line arrived earlier. Duplicates in the first delivery all count.

    Only the few lines delivered more than once are joined back, so no window has to buffer a line's duplicates.
    """
    arrivals = staging.groupBy(*LINE_COLUMNS).agg(
        F.min(arrival_column).alias("first"), F.max(arrival_column).alias("last")
    )
    redelivered = arrivals.filter(F.col("first") < F.col("last")).select(
        F.struct(*LINE_COLUMNS).alias("line"), "first"
    )
    is_redelivery = F.coalesce(F.col(arrival_column) > F.col("first"), F.lit(False))
    joined = staging.join(
        materialize(redelivered), _line_join_conditions("line"), "left"
    )
    return joined.select(*staging.columns, is_redelivery.alias("is_redelivery"))


def materialize_marked_redeliveries(
    staging: DataFrame, arrival_column: str = "loaded_at"
) -> DataFrame:
    """Materialize the result of ``mark_redeliveries``, shuffling only the lines that could be redeliveries.

    Identical lines have the same invoice and sale time, so they hash to the same bucket. A bucket whose lines all
    arrived together contains no redeliveries. The IDs of the remaining buckets are bounded in number, so they are
    broadcast, and only their lines are compared on all columns.
    """
    bucket = F.pmod(F.xxhash64("invoice", "invoice_date"), F.lit(DEDUP_HASH_BUCKETS))
    buckets = staging.groupBy(bucket.alias("cell")).agg(
        (F.min(arrival_column) < F.max(arrival_column)).alias("is_mixed")
    )
    flagged = staging.join(
        F.broadcast(buckets.filter("is_mixed").select("cell")),
        bucket == F.col("cell"),
        "left",
    )
    flagged = materialize(
        flagged.select(*staging.columns, F.col("cell").isNotNull().alias("is_doubtful"))
    )
    marked_candidates = materialize(
        mark_redeliveries(
            flagged.filter("is_doubtful").drop("is_doubtful"), arrival_column
        )
    )
    return marked_candidates.union(
        flagged.filter(~F.col("is_doubtful")).select(*staging.columns, F.lit(False))
    )


def mark_recent_redeliveries(
    staging: DataFrame, is_recent: Column, arrival_column: str = "loaded_at"
) -> DataFrame:
    """Apply ``mark_redeliveries`` to recent rows only, semi-joining older rows rather than aggregating them all.

    Identical lines have the same sale date, so rows from other dates are dropped right after the scan, and files that
    end before the earliest relevant date are skipped. The broadcast is small because it has one row per date.
    """
    recent_lines = materialize(
        staging.filter(is_recent)
        .select(F.struct(*LINE_COLUMNS).alias("line"))
        .distinct()
    )
    recent_dates = F.broadcast(
        recent_lines.select(
            F.to_date("line.invoice_date").alias("recent_day")
        ).distinct()
    )
    (min_date,) = recent_lines.agg(
        F.to_date(F.min("line.invoice_date")).cast("string")
    ).first()
    pruned = staging.filter(
        F.col("invoice_date").isNull()
        | (F.col("invoice_date") >= F.lit(min_date).cast("date"))
    )
    same_date_lines = pruned.join(
        recent_dates,
        F.to_date("invoice_date").eqNullSafe(F.col("recent_day")),
        "left_semi",
    )
    matching_lines = materialize(
        same_date_lines.join(recent_lines, _line_join_conditions("line"), "left_semi")
    )
    return mark_redeliveries(matching_lines, arrival_column).filter(is_recent)


def rejection_reason() -> Column:
    """Return the reason a marked line is rejected, ``incomplete`` or ``redelivered``, or null if it is valid."""
    has_missing_field = F.greatest(*map(F.isnull, REQUIRED_FIELDS))
    return F.when(has_missing_field, "incomplete").when(
        F.col("is_redelivery"), "redelivered"
    )


def derived_fact_columns() -> dict[str, Column]:
    """Return the fact columns that can be derived from a staged line without a dimension lookup."""
    return {
        "date_key": F.to_date("invoice_date"),
        "unit_price": F.col("price"),
        "is_return": F.col("quantity") < 0,
        "load_date": F.to_date("loaded_at"),
    }


@dataclass(frozen=True)
class KeyLookups:
    """Lookup tables mapping each staged customer id, stock code and country to its minimum surrogate key."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame

    @classmethod
    def of(
        cls, customers: DataFrame, products: DataFrame, stores: DataFrame
    ) -> KeyLookups:
        """Build and materialize the lookups, so that every batch of a load can reuse them."""
        normalized_customers = customers.withColumn(
            "customer_id", to_staging_customer_id("customer_id")
        )
        lookups = (
            normalized_customers.groupBy("customer_id").agg(
                F.min("customer_key").alias("customer_key")
            ),
            products.groupBy("stock_code").agg(
                F.min("product_key").alias("product_key")
            ),
            stores.groupBy("country").agg(F.min("store_key").alias("store_key")),
        )
        return cls(
            *run_concurrently(
                customers.sparkSession,
                *(partial(materialize, lookup) for lookup in lookups),
            )
        )

    def resolve(self, lines: DataFrame) -> DataFrame:
        """Add surrogate keys and derived fact columns to batch or streaming staged lines. Unmatched keys are null.

        Customers are joined before products, since an invoice's lines compress well while they stay co-located.
        """
        return (
            lines.withColumns(derived_fact_columns())
            .join(broadcast_if_small(self.stores), "country", "left")
            .join(self.customers, "customer_id", "left")
            .join(self.products, "stock_code", "left")
        )


def with_load_status(resolved: DataFrame) -> DataFrame:
    """Add ``status`` to resolved lines: ``redelivered``, ``held`` if a required key is missing, or ``appended``."""
    is_unknown_customer = (F.col("customer_id") != "") & F.col("customer_key").isNull()
    has_missing_key = (
        F.col("product_key").isNull() | F.col("date_key").isNull() | is_unknown_customer
    )
    status = (
        F.when(F.col("is_redelivery"), "redelivered")
        .when(has_missing_key, "held")
        .otherwise("appended")
    )
    return resolved.withColumn("status", status)


def find_missing_fact_rows(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the expected fact rows that are not among the existing ones, respecting duplicate counts.

    A row loaded with a null ``store_key``, before its country was known, matches one expected row that now has a store.
    """
    recent = existing.filter(
        F.col("load_date") >= expected.agg(F.min("load_date")).scalar()
    )
    match_key = F.struct(*existing.drop("store_key").columns)
    unmatched = materialize(expected.exceptAll(recent))
    existing_null_store, expected_null_store = (
        df.filter(F.col("store_key").isNull()) for df in (recent, expected)
    )
    stale_counts = (
        existing_null_store.exceptAll(expected_null_store)
        .groupBy(match_key.alias("line"))
        .count()
    )
    row_number = F.row_number().over(
        Window.partitionBy("line").orderBy(F.desc("store_key"))
    )
    already_loaded = (
        unmatched.join(stale_counts, match_key == F.col("line"))
        .withColumn("copy", row_number)
        .filter("copy <= count")
    )
    return unmatched.exceptAll(already_loaded.select(unmatched.columns))
