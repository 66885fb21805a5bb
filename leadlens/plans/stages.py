"""Stage builders: derived tables from the raw input tables.

``Inputs`` reads the six input tables of a folder with their declared
schemas. The functions below chain operators into the standard stages; each
returns a lazy DataFrame, so Catalyst sees the whole plan from the scans on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import affordability as aff
from leadlens.operators import categorize as cat
from leadlens.operators import cleaning, intent, leads, splits
from leadlens.sources.tables import read_input


@dataclass
class Inputs:
    """The input tables stored as ``<tables_dir>/<name>.parquet``, or as headed CSV in ``<tables_dir>/<name>.csv``."""
    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.tables_dir, name, self.fmt)
        return self._cache[name]

    def arrived_before(self, day: dt.date) -> Inputs:
        """The inputs as they stood at 00:00 UTC of ``day``.

        Ledger rows and events that arrived later are left out, whatever their own
        date. Loan outcomes were not known yet. The customer master has no history.
        """
        start = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
        return Inputs(self.spark, self.tables_dir, {
            "customer_master": self.customer_master,
            "transaction_ledger": self.transaction_ledger.where(F.col("ingested_at") < start),
            "behavioral_log": self.behavioral_log.where(F.col("received_at") < start),
            "loan_outcomes": self.loan_outcomes.where(F.lit(False))}, self.fmt)

    @property
    def customer_master(self) -> DataFrame:
        return self.table("customer_master")

    @property
    def transaction_ledger(self) -> DataFrame:
        return self.table("transaction_ledger")

    @property
    def behavioral_log(self) -> DataFrame:
        return self.table("behavioral_log")

    @property
    def loan_outcomes(self) -> DataFrame:
        return self.table("loan_outcomes")

    @property
    def lead_requests(self) -> DataFrame:
        return self.table("lead_requests")

    @property
    def label_prototypes(self) -> DataFrame:
        return self.table("label_prototypes")


def customers(inp: Inputs) -> DataFrame:
    return cleaning.clean_customers(inp.customer_master)


def ledger(inp: Inputs) -> DataFrame:
    return cleaning.dedup_ledger(inp.transaction_ledger)


def events(inp: Inputs) -> DataFrame:
    return cleaning.dedup_events(inp.behavioral_log)


def categorised(inp: Inputs) -> DataFrame:
    return cat.categorize(ledger(inp))


def affordability_features(inp: Inputs) -> DataFrame:
    return aff.affordability_features(categorised(inp), customers(inp))


def intent_features(inp: Inputs) -> DataFrame:
    return intent.intent_features(events(inp), customers(inp))


def income_frame(inp: Inputs) -> DataFrame:
    return splits.income_frame(customers(inp))


def holdout(inp: Inputs) -> DataFrame:
    rows = splits.income_training_rows(income_frame(inp)).select("customer_id")
    return splits.holdout_split(rows)


def known_outcomes(inp: Inputs) -> DataFrame:
    """customer_id and applied_flag of the clean customers whose outcome is known."""
    return customers(inp).select("customer_id").join(
        inp.loan_outcomes.select("customer_id", "applied_flag"), "customer_id")


def stratified(inp: Inputs) -> DataFrame:
    return splits.stratified_split(known_outcomes(inp), "applied_flag")


def stand_in_leads(inp: Inputs, feats: DataFrame | None = None, intents: DataFrame | None = None) -> DataFrame:
    """Assembled leads with fixed stand-ins for both model outputs.

    Estimated income is the average monthly credit; intent is
    least(95, 10 + 15 x intent events) / 100. Both feature tables are built from
    ``inp`` unless given.
    """
    feats = affordability_features(inp) if feats is None else feats
    intents = intent_features(inp) if intents is None else intents
    frame = income_frame(inp)
    income = frame.join(feats.select("customer_id", F.col("avg_monthly_credit").alias("estimated_monthly_income")),
                        "customer_id", "left")
    n_intent = F.col("calculator_use_count_total") + F.col("product_page_view_count_total")
    scores = intents.select("customer_id", "preferred_product", leads.stand_in_intent(n_intent).alias("intent_probability"))
    return leads.assemble_leads(income, scores, feats, customers(inp), inp.loan_outcomes)


def stand_in_ranked(inp: Inputs) -> DataFrame:
    """The ranked lead table built from the stand-in scores."""
    return leads.score_leads(stand_in_leads(inp))


def ranked_as_of(inp: Inputs, run_dates: list[dt.date]) -> Iterator[tuple[dt.date, DataFrame]]:
    """(date, ranked leads) of each run date, every run from only the data that had arrived by then.

    Ledger and events are read once, whatever the number of runs: their totals are kept
    apart by the first run that could see them, and a run adds up those of all runs
    until then.
    """
    dates = sorted(run_dates)

    def first_run(arrived: str) -> Column:
        """Number of the first run after the arrival, null if there is none."""
        start = [F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)) for d in dates]
        return F.coalesce(*[F.when(F.col(arrived) < s, F.lit(k)) for k, s in enumerate(start)])

    months = aff.month_totals(categorised(inp), first_run("ingested_at").alias("run")).where("run is not null").checkpoint()
    products = intent.product_totals(events(inp), first_run("received_at").alias("run")).where("run is not null").checkpoint()
    clean = customers(inp).checkpoint()
    for k, day in enumerate(dates):
        feats = aff.features_of_months(aff.merge_months(months.where(F.col("run") <= k)), clean)
        intents = intent.features_of_products(intent.merge_products(products.where(F.col("run") <= k)), clean)
        yield day, leads.score_leads(stand_in_leads(inp.arrived_before(day), feats, intents))
