"""Narration categoriser and its evaluation.

The categoriser is one CASE WHEN chain of regular-expression tests over the
narration: the first rule that matches wins, and text that matches no rule
falls back to ``discretionary``. A pattern is searched only in narrations that
hold one of its words, as plain words are found many times faster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from leadlens.functions.text import collapse_ws, strip_ws

# Ordered categorisation rules: (category, pattern). Patterns are searched
# anywhere in the narration, ignoring case; \b and \d are Unicode-aware.
RULES: tuple[tuple[str, str], ...] = (
    ("bounce", r"RETURN|INSUFFICIENT|BOUNCE|ECS.?RETURN"),
    ("emi", r"\bEMI\b|LOAN\d+|ECS-EMI"),
    ("rent", r"\bRENT\b|LANDLORD"),
    ("salary", r"\bSAL(ARY)?\b|SALARY CREDIT"),
    ("window_dressing", r"TRANSFER-IN"),
    ("business_income", r"CLIENTPAY|BUSINESS RECEIPT"),
)
# Upper-case ASCII words, one of which is in every match of the pattern. Patterns that
# aren't listed are searched in every narration.
PATTERN_WORDS: dict[str, tuple[str, ...]] = {
    r"RETURN|INSUFFICIENT|BOUNCE|ECS.?RETURN": ("RETURN", "INSUFFICIENT", "BOUNCE"),
    r"\bEMI\b|LOAN\d+|ECS-EMI": ("EMI", "LOAN"),
    r"\bRENT\b|LANDLORD": ("RENT", "LANDLORD"),
    r"\bSAL(ARY)?\b|SALARY CREDIT": ("SAL",),
    r"TRANSFER-IN": ("TRANSFER-IN",),
    r"CLIENTPAY|BUSINESS RECEIPT": ("CLIENTPAY", "BUSINESS RECEIPT"),
}
# Spend narrations (card payments, food and shopping apps) need no rule of
# their own: they take the fallback label, so the chain skips testing them.
FALLBACK = "discretionary"

# The seven categories, in the order of the feature tables.
CATEGORIES = ("salary", "business_income", "emi", "rent", "discretionary", "bounce", "window_dressing")


def _matches(text: Column, pattern: str) -> Column:
    matches = text.rlike(f"(?iU){pattern}")
    if pattern not in PATTERN_WORDS:
        return matches
    # Some letters beyond ASCII equal ASCII ones when case is ignored, so such texts are always searched.
    worth_it = F.octet_length(text) != F.char_length(text)
    for word in PATTERN_WORDS[pattern]:
        worth_it |= F.upper(text).contains(word)
    return worth_it & matches


def category_expr(text: Column, rules=RULES, fallback: str = FALLBACK) -> Column:
    """The category of ``text``: first matching rule, else ``fallback`` (also for null)."""
    expr = None
    for category, pattern in rules:
        cond = text.isNotNull() & _matches(text, pattern)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(fallback)


def categorize(ledger: DataFrame, rules=RULES, fallback: str = FALLBACK,
               text_col: str = "narration_raw", out_col: str = "predicted_category") -> DataFrame:
    """Add ``predicted_category`` from the narration alone."""
    return ledger.withColumn(out_col, category_expr(F.col(text_col), rules, fallback))


def accuracy(df: DataFrame, true_col: str = "true_category",
             pred_col: str = "predicted_category") -> DataFrame:
    """One row: n_rows, n_correct (exact string match) and their ratio."""
    return (df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col(true_col) == F.col(pred_col)).alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows"))))


def confusion_matrix(df: DataFrame, true_col: str = "true_category",
                     pred_col: str = "predicted_category",
                     classes: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Counts per (true, predicted) pair, zero-filled over ``classes``.

    A pivot over the fixed class list keeps the schema static; the class list
    is also unioned in as true classes so absent ones still get their rows.
    A true category outside the list keeps its own rows.
    """
    spark = df.sparkSession
    pivoted = df.groupBy(F.col(true_col).alias("true_category")).pivot(pred_col, list(classes)).count()
    seeds = spark.createDataFrame([(c,) for c in classes], "true_category string")
    wide = pivoted.unionByName(seeds, allowMissingColumns=True)
    stacked = wide.unpivot("true_category", list(classes), "predicted_category", "n")
    return (stacked.groupBy("true_category", "predicted_category")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")))


def class_recall(df: DataFrame, true_col: str = "true_category",
                 pred_col: str = "predicted_category") -> DataFrame:
    """Per true class: n, n_correct and recall = n_correct / n."""
    return (df.groupBy(F.col(true_col).alias("true_category"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(true_col) == F.col(pred_col)).alias("n_correct"))
            .withColumn("recall", F.try_divide(F.col("n_correct").cast("double"), F.col("n"))))


def narration_shape(text: Column) -> Column:
    """Trimmed, upper-cased text with digit runs as '#' and white-space runs as one space."""
    return collapse_ws(F.regexp_replace(F.upper(strip_ws(text)), r"(?U)\d+", "#"))


def unmatched_patterns(categorised: DataFrame, rules=RULES, top: int = 20,
                       text_col: str = "narration_raw") -> DataFrame:
    """The ``top`` most frequent narration shapes that no named rule matches.

    Rows with a non-blank narration that no rule matches (their label came
    from the fallback) are shaped and counted. Ties are broken by pattern.
    """
    text = F.col(text_col)
    hit = None
    for c, p in rules:
        if c == FALLBACK:
            continue
        m = _matches(text, p)
        hit = m if hit is None else (hit | m)
    rows = categorised.where(text.isNotNull() & (strip_ws(text) != "") & ~hit)
    counted = rows.groupBy(narration_shape(text).alias("pattern")).agg(F.count(F.lit(1)).alias("n"))
    best = counted.orderBy(F.col("n").desc(), F.col("pattern").asc()).limit(top)
    # At most ``top`` rows remain, so this window is tiny.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("pattern").asc())))
