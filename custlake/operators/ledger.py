"""Ledger operators: balances, monthly totals, running balances, reconciliation.

Amounts are doubles with two decimals in the lake; every sum here is exact in
cents (decimal) and turned into a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.times import parse_time, utc_iso_text
from custlake.operators.sequence import running_sum
from custlake.operators.unify import MONEY

CREDIT, DEBIT = "CREDIT", "DEBIT"
# Money with exactly two decimals, as typed ledger amounts are declared.
AMOUNT_TYPE = "decimal(12,2)"
# An entry's order reference: the first run of six or more digits in its text.
ORDER_REF_PATTERN = r"(\d{6,})"


def _signed_cents() -> F.Column:
    """Credit positive, debit negative, anything else zero, as decimal."""
    amt = F.col("amount").cast(MONEY)
    return (
        F.when(F.col("entry_type") == CREDIT, amt)
        .when(F.col("entry_type") == DEBIT, -amt)
        .otherwise(F.lit(0).cast(MONEY))
    )


def _typed_sum(kind: str) -> F.Column:
    return F.coalesce(
        F.sum(F.when(F.col("entry_type") == kind, F.col("amount").cast(MONEY))),
        F.lit(0).cast(MONEY),
    )


def ledger_balance(ledger: DataFrame) -> DataFrame:
    """Entries, exact credits, debits and balance per customer id as stored."""
    g = ledger.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("entries"),
        _typed_sum(CREDIT).alias("c"),
        _typed_sum(DEBIT).alias("d"),
    )
    return g.select(
        "customer_id", "entries",
        F.col("c").cast("double").alias("credits"),
        F.col("d").cast("double").alias("debits"),
        (F.col("c") - F.col("d")).cast("double").alias("balance"),
    )


def ledger_monthly_totals(ledger: DataFrame) -> DataFrame:
    t = ledger.select(parse_time("entry_ts").alias("ts"), "entry_type", "amount").where(
        F.col("ts").isNotNull()
    )
    return t.groupBy(F.trunc(F.to_date("ts"), "month").alias("month"), "entry_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("amount").cast(MONEY)).cast("double").alias("amount"),
    )


def ledger_id_number() -> F.Column:
    """Numeric value of a text ledger id, for ordering (null when not digits)."""
    return F.col("ledger_id").try_cast("decimal(38,0)")


def running_balance(ledger: DataFrame) -> DataFrame:
    """Balance per customer after each entry, in time then numeric-id order."""
    t = ledger.select(
        "ledger_id", "customer_id",
        parse_time("entry_ts").alias("entry_time"),
        ledger_id_number().alias("id_num"),
        (_signed_cents() * 100).cast("bigint").alias("cents"),
    ).where(F.col("entry_time").isNotNull())
    r = running_sum(t, "customer_id", ["entry_time", "id_num", "ledger_id"], "cents", "run_cents")
    return r.select(
        "ledger_id", "customer_id", "entry_time",
        (F.col("run_cents").cast(MONEY) / 100).cast("double").alias("balance"),
    )


def normalize_times(ledger: DataFrame) -> DataFrame:
    return ledger.select("ledger_id", utc_iso_text(parse_time("entry_ts")).alias("entry_ts_utc"))


def order_ref() -> F.Column:
    ref = F.regexp_extract(F.coalesce(F.col("description"), F.lit("")), ORDER_REF_PATTERN, 1)
    return F.when(ref != "", ref.try_cast("bigint"))


def by_order_ref(ledger: DataFrame) -> DataFrame:
    """Debit entries and exact sums of both types for each order that entries refer to."""
    return (
        ledger.select(order_ref().alias("order_id"), "entry_type", "amount")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("entry_type") == DEBIT).alias("debit_entries"),
            _typed_sum(DEBIT).alias("deb"),
            _typed_sum(CREDIT).alias("cred"),
        )
    )


def refund_review(returns: DataFrame, ledger: DataFrame) -> DataFrame:
    """Whether refunds and ledger credits of each returned order exceed what was paid for it."""
    none = F.lit(0).cast(MONEY)
    back = returns.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("returns"), F.coalesce(F.sum(F.col("refund").cast(MONEY)), none).alias("ref"))
    j = back.join(by_order_ref(ledger), "order_id", "left")
    paid, credited = F.coalesce("deb", none), F.coalesce("cred", none)
    state = F.when(F.coalesce("debit_entries", F.lit(0)) == 0, F.lit("unpaid")).when(
        F.col("ref") + credited > paid, F.lit("over")).otherwise(F.lit("covered"))
    return j.select(
        "order_id", "returns", F.col("ref").cast("double").alias("refunds"),
        paid.cast("double").alias("paid"), credited.cast("double").alias("credited"), state.alias("state"))


def ledger_order_match(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order, debit entries and exact debited/credited sums found by order reference."""
    refs = by_order_ref(ledger)
    j = orders.select("order_id", "total", "status").join(refs, "order_id", "left")
    n_deb = F.coalesce(F.col("debit_entries"), F.lit(0)).cast("bigint")
    deb = F.coalesce(F.col("deb"), F.lit(0).cast(MONEY))
    cred = F.coalesce(F.col("cred"), F.lit(0).cast(MONEY))
    net = deb - cred
    due = F.when(F.col("status") == "CANCELED", F.lit(0).cast(MONEY)).otherwise(
        F.col("total").cast(MONEY)
    )
    state = F.when(n_deb == 0, F.lit("unpaid")).when(net == due, F.lit("matched")).otherwise(
        F.lit("mismatch")
    )
    return j.select(
        "order_id", "total", n_deb.alias("debit_entries"),
        deb.cast("double").alias("debited"), cred.cast("double").alias("credited"),
        state.alias("state"),
    )


def double_postings(ledger: DataFrame) -> DataFrame:
    """Groups of entries equal in every field but the id (null equals null)."""
    same = ["customer_id", "entry_ts", "entry_type", "amount", "description"]
    g = ledger.groupBy(*same).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list(F.struct(ledger_id_number().alias("n"), F.col("ledger_id")))).alias("ids"),
    ).where(F.col("copies") > 1)
    return g.select(
        F.col("ids")[0]["ledger_id"].alias("first_ledger_id"),
        "customer_id", "amount", "copies",
        F.transform("ids", lambda x: x["ledger_id"]).alias("ledger_ids"),
    )


def ledger_violations() -> F.Column:
    """Reasons a ledger row does not fit its declared types, as an array."""
    reasons = [
        ("bad_ledger_id", ~F.coalesce(F.col("ledger_id").rlike(r"^[0-9]+$"), F.lit(False))
         | F.col("ledger_id").try_cast("bigint").isNull()),
        ("bad_entry_ts", parse_time("entry_ts").isNull()),
        ("bad_entry_type", ~F.coalesce(F.col("entry_type").isin(CREDIT, DEBIT), F.lit(False))),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0)
         | F.coalesce(F.col("amount").try_cast(AMOUNT_TYPE).cast("double") != F.col("amount"),
                      F.lit(True))),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]), lambda x: x.isNotNull()
    )


def typed_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows typed as declared, invalid rows with their reasons)."""
    checked = ledger.withColumn("reasons", ledger_violations())
    valid = checked.where(F.size("reasons") == 0).select(
        F.col("ledger_id").cast("bigint").alias("ledger_id"),
        "customer_id",
        parse_time("entry_ts").alias("entry_time"),
        "entry_type",
        F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
        "description",
    )
    invalid = checked.where(F.size("reasons") > 0)
    return valid, invalid
