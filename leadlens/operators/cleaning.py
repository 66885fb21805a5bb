"""Clean inputs: de-duplicated customers, ledger and events, plus validation.

Every later stage computes on these outputs, never on the raw rows.
De-duplication touches only rows whose key repeats; all others pass without a
shuffle, and the copies of a key are combined inside each map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import norm_code, norm_text

CUSTOMER_CODE_COLUMNS = ("occupation_type", "city_tier", "residence_type")
EVENT_TYPES = ("app_login", "loan_calculator_used", "product_page_view",
               "customer_care_chat", "sms_click")
LEDGER_CUTOFF = "2025-06-30"
MAX_SESSION_SECONDS = 86_400
REPEAT_BITS = 2 ** 26


def _one_per_key(df: DataFrame, key: str, merge: Callable[[str], Column] = F.min,
                 stored: DataFrame | None = None) -> DataFrame:
    """One row per ``key``, for tables whose rows with one key are copies; ``merge`` tells which copy's column stays.

    Few keys repeat. They are found by counting 64-bit hashes of the keys, the only
    shuffle that every row takes part in. Each repeated hash sets one of ``REPEAT_BITS``
    bits, which every task gets: rows whose bit is set are shuffled and grouped by the key
    itself, so a single row that shares a bit stays as it is, and all others stay where they
    are. Every column is merged by itself, so columns that a query doesn't use are neither
    read nor shuffled.

    Keys in ``stored``, which has the column ``key``, are left out. They are found in the same
    way: a key in both tables has a repeated hash.
    """
    hashed = F.xxhash64(key)
    hashes = df.select(hashed.alias("_hash"))
    if stored is not None:
        hashes = hashes.unionAll(stored.select(hashed.alias("_hash")))
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # 64 bits a row: the table has REPEAT_BITS / 64 rows at most, however many keys repeat.
    bits = F.broadcast(repeated.groupBy(_word(F.col("_hash")).alias("_repeated_word"))
                       .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _place(F.col("_hash")))).alias("_bits")))
    if stored is None and df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        # A small table comes in few splits; later steps should still use every core. Rows that
        # are added to a stored table are only written, which isn't worth a shuffle.
        df = df.repartition(key)
    marked = df.withColumn("_word", _word(hashed)).withColumn("_place", _place(hashed))
    repeats = (F.col("_word") == F.col("_repeated_word")) & (F.getbit("_bits", F.col("_place")) == 1)
    single = marked.join(bits, repeats, "left_anti").select(*df.columns)
    merged = (marked.join(bits, repeats, "left_semi").groupBy(key)
              .agg(*[merge(c).alias(c) for c in df.columns if c != key]))
    if stored is not None:
        known = (stored.select(key, _word(hashed).alias("_word"), _place(hashed).alias("_place"))
                 .join(bits, repeats, "left_semi").select(key))
        merged = merged.join(known, key, "left_anti")
    return single.unionAll(merged.select(*df.columns))


def _word(hashed: Column) -> Column:
    """Which group of 64 bits a hash falls into."""
    return F.pmod(F.shiftright(hashed, 6), F.lit(REPEAT_BITS // 64))


def _place(hashed: Column) -> Column:
    """The bit of a hash in its group."""
    return hashed.bitwiseAND(F.lit(63)).cast("int")


def clean_customers(customer_master: DataFrame) -> DataFrame:
    """One row per customer_id with trimmed, lower-cased categorical codes.

    Rows sharing an id are re-exported copies, of which one is kept. Codes that are empty after
    trimming become null; every other column is kept exactly as stored.
    """
    # Small beside the ledger and the events, so one plain aggregate is quicker than looking for repeats first.
    one = customer_master.groupBy("customer_id").agg(
        *[F.min(c).alias(c) for c in customer_master.columns if c != "customer_id"])
    return one.select(*[norm_code(c).alias(c) if c in CUSTOMER_CODE_COLUMNS else F.col(c)
                        for c in customer_master.columns])


def dedup_ledger(transaction_ledger: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per transaction_id, keeping the earliest ``ingested_at``.

    Re-deliveries agree in every column but ``ingested_at``; exact copies are
    absorbed the same way. Nulls in other columns are kept. Columns are aggregated
    one by one, so unused ones are neither read nor shuffled. Transactions whose id is in
    ``stored`` are left out.
    """
    return _one_per_key(transaction_ledger, "transaction_id",
                        lambda c: F.min(c) if c == "ingested_at" else F.min_by(c, "ingested_at"), stored)


def dedup_events(behavioral_log: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per event_id with ``event_type`` and ``product_viewed`` trimmed and lower-cased.

    Events whose id is in ``stored`` are left out.
    """
    one = _one_per_key(behavioral_log, "event_id", stored=stored)
    return one.select(*[norm_text(c).alias(c) if c in ("event_type", "product_viewed") else F.col(c)
                        for c in behavioral_log.columns])


def _with_known_flag(df: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Add ``_known`` = customer_id exists in the customer master (exact match)."""
    ids = (customer_master.where(F.col("customer_id").isNotNull())
           .select("customer_id").distinct().withColumn("_known", F.lit(True)))
    return df.join(ids, "customer_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def ledger_checks(ledger: DataFrame, customer_master: DataFrame,
                  cutoff: str = LEDGER_CUTOFF) -> DataFrame:
    """The ledger with ``reason`` = first failed check, or null when the row passes.

    Checks in order: missing_customer, unknown_customer, missing_amount,
    bad_direction (not credit/debit, or sign disagrees), after_cutoff.
    """
    d = norm_text("direction")
    amount = F.col("amount")
    reason = (F.when(F.col("customer_id").isNull(), "missing_customer")
              .when(~F.col("_known"), "unknown_customer")
              .when(amount.isNull(), "missing_amount")
              .when(d.isNull() | ~d.isin("credit", "debit")
                    | ((d == "credit") & (amount < 0)) | ((d == "debit") & (amount > 0)), "bad_direction")
              .when(F.col("date") > F.lit(cutoff).cast("date"), "after_cutoff"))
    return _with_known_flag(ledger, customer_master).withColumn("reason", reason).drop("_known")


def event_checks(events: DataFrame, customer_master: DataFrame,
                 max_seconds: int = MAX_SESSION_SECONDS) -> DataFrame:
    """Events with ``reason`` = first failed check, or null when the event passes.

    ``events`` are de-duplicated events (``dedup_events``; types already
    normalised). Checks: unknown_customer, bad_event_type, bad_duration
    (negative or above a day; null passes).
    """
    dur = F.col("session_duration_seconds")
    reason = (F.when(~F.col("_known"), "unknown_customer")
              .when(F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES), "bad_event_type")
              .when((dur < 0) | (dur > max_seconds), "bad_duration"))
    return _with_known_flag(events, customer_master).withColumn("reason", reason).drop("_known")
