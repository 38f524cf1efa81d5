"""Fare audits that run on the raw table, because cleaning drops itemized charges and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.numbers import two_places
from curbtime.functions.times import month_start
from curbtime.operators.cleaning import to_clean_columns
from curbtime.operators.gates import with_accepted_flag
from curbtime.operators.sieve import mark_possible_matches
from curbtime.schemas import ROUTE_KEYS

# Itemized charges that should sum to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# A reversal matches the original trip on these columns and has a negated total.
_REVERSAL_KEYS = [
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    *ROUTE_KEYS,
]


def fare_reconciliation(raw: DataFrame) -> DataFrame:
    """Summarize discrepancies between totals and itemized charges by vendor and payment type.

    Amounts are rounded to cents first. Charges that are missing or at least 10^8 in magnitude are
    treated as 0, and rows with such a total are excluded.
    """
    amount_exprs = (
        f"IF(abs({name}) < 1e8D, {name}, 0) AS {name}"
        for name in ("total_amount", *CHARGE_COLUMNS)
    )
    diff = " - ".join(
        two_places(name, "decimal(11,2)") for name in ("total_amount", *CHARGE_COLUMNS)
    )
    return (
        raw.filter("abs(total_amount) < 1e8D")
        .selectExpr("vendor_id", "payment_type", *amount_exprs)
        .groupBy(
            "vendor_id", "payment_type", F.expr(f"CAST({diff} AS decimal(12,2)) AS gap")
        )
        .count()
        .groupBy("vendor_id", "payment_type")
        .agg(
            F.expr("sum(count) AS checked_rows"),
            F.expr("sum(IF(gap > 0, count, 0)) AS over_rows"),
            F.expr("sum(IF(gap < 0, count, 0)) AS under_rows"),
            F.expr("CAST(sum(gap * count) AS decimal(20,2)) AS net_gap"),
            F.expr("max(abs(gap)) AS largest_gap"),
        )
    )


def reversed_fares(raw: DataFrame) -> DataFrame:
    """Compute monthly gross revenue and revenue net of reversals (rows with a negative total).

    The quality gates drop a reversal but keep the original trip. Each reversal cancels at most one
    matching trip. One aggregation handles both summing and matching: trips ruled out by a Bloom
    filter of the reversals are aggregated map-side by month, and the rest are grouped with the
    reversals on the full key.
    """
    match_keys = ", ".join([*_REVERSAL_KEYS, "abs(total_amount)"])
    hashed = with_accepted_flag(raw).selectExpr(
        "*", f"xxhash64({match_keys}) AS fingerprint"
    )
    keyed_rows = mark_possible_matches(
        hashed.filter("accepted OR total_amount < 0"),
        hashed.filter("total_amount < 0"),
        "fingerprint",
    ).selectExpr(
        f"{month_start('tpep_pickup_datetime')} AS month",
        f"IF(may_match, struct({match_keys}), NULL) AS match",
        "IF(accepted, total_amount, NULL) AS total_amount",
        "accepted",
    )
    return (
        to_clean_columns(
            keyed_rows, ["total_amount"], keep=["month", "match", "accepted"]
        )
        .groupBy("month", "match")
        .agg(
            F.expr("count_if(accepted) AS trips"),
            F.expr("least(count_if(accepted), count_if(NOT accepted)) AS pairs"),
            F.expr("sum(total_amount) AS billed"),
            F.expr("max(total_amount) AS charge"),
        )
        .filter("trips > 0")
        .groupBy("month")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(pairs) AS cancelled_trips"),
            F.expr("CAST(sum(billed) AS decimal(20,2)) AS billed"),
            F.expr("CAST(sum(billed - pairs * charge) AS decimal(20,2)) AS net_billed"),
        )
    )
