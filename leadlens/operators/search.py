"""Lead filters and saved-search answering over the ranked lead table.

Saved searches are free text. Each request is interpreted with column
expressions: vocabulary phrases tag a product and an occupation, a nearest
vocabulary vector is the fallback tag, and regular expressions read the
limit, income bounds and outcome wishes. The vocabulary is a table of any size
and is joined.

Matching a request against leads is an equi-join on the request's equality
constraints: each lead is listed under every combination of its own values
and "any", so a request with unset constraints joins on "any". Requests with
equal constraints are answered once. An income range is a stretch of the leads
sorted by income (``ranges.best_in_ranges``), so the matches of a broad request
are counted and ranked without listing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.functions.text import grouped_amount, strip_ws
from leadlens.operators.ranges import best_in_ranges

GROUPS = ("product", "occupation")
VOCABULARY_BLOCKS = 16
SIMILARITY_THRESHOLD = 0.45
COSINE_EPS = 1e-8
DEFAULT_LIMIT = 10
ANY = "\u0000any"  # marks an unset constraint in the match keys


def filter_leads(leads: DataFrame, product: str | None = None, occupation: str | None = None,
                 id_contains: str | None = None) -> DataFrame:
    """Leads equal to the given product and occupation whose id contains the term.

    The id term is trimmed and upper-cased first. Adds n_shown (kept leads) and
    n_total (all leads) as scalar subqueries.
    """
    cond = F.lit(True)
    if product is not None:
        cond = cond & (F.col("preferred_product") == product)
    if occupation is not None:
        cond = cond & (F.col("occupation_type") == occupation)
    if id_contains is not None and id_contains.strip():
        cond = cond & F.col("customer_id").contains(id_contains.strip().upper())
    kept = leads.where(F.coalesce(cond, F.lit(False)))
    return kept.select("*", kept.agg(F.count(F.lit(1))).scalar().alias("n_shown"),
                       leads.agg(F.count(F.lit(1))).scalar().alias("n_total"))


def lead_constraints(product=None, occupation=None, min_income=None, max_income=None,
                     applied=None, converted=None) -> Column:
    """The AND of the given constraints (income bounds inclusive); a null flag fails."""
    cond = F.lit(True)
    if product is not None:
        cond = cond & (F.col("preferred_product") == F.lit(product))
    if occupation is not None:
        cond = cond & (F.col("occupation_type") == F.lit(occupation))
    if min_income is not None:
        cond = cond & (F.col("estimated_monthly_income") >= F.lit(float(min_income)))
    if max_income is not None:
        cond = cond & (F.col("estimated_monthly_income") <= F.lit(float(max_income)))
    if applied is not None:
        cond = cond & (F.col("applied_flag") == F.lit(int(applied)))
    if converted is not None:
        cond = cond & (F.col("converted_flag") == F.lit(int(converted)))
    return F.coalesce(cond, F.lit(False))


def search_leads(leads: DataFrame, limit: int = DEFAULT_LIMIT, **constraints) -> DataFrame:
    """The first ``limit`` matches by score descending, then rank, with the match count."""
    matched = leads.where(lead_constraints(**constraints))
    order = [F.col("lead_priority_score").desc_nulls_last(), F.col("rank").asc()]
    top = matched.orderBy(*order).limit(limit)
    # At most ``limit`` rows: numbering them is a tiny window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "customer_id", "rank",
                      matched.agg(F.count(F.lit(1))).scalar().alias("n_matches"))


def tag_by_phrase(requests: DataFrame, vocabulary: DataFrame, text_col: str = "text") -> DataFrame:
    """``product_label`` and ``occupation_label``: label of the first phrase, by prototype_id, in the lower-cased text.

    ``vocabulary`` has prototype_id, label_group, label and phrase. Texts meet
    only the phrases that begin with one of their own stretches of characters,
    as long as the shortest phrase.
    """
    phrases = vocabulary.where(F.col("phrase").isNotNull()).select("prototype_id", "label_group", "label", "phrase")
    shortest = phrases.where("phrase <> ''").agg(F.min(F.length("phrase"))).first()[0] or 1
    # Of equal phrases of a group the first one decides.
    phrases = (phrases.groupBy("label_group", "phrase").agg(F.min(F.struct("prototype_id", "label")).alias("first"))
               .withColumn("start", F.substring("phrase", 1, shortest)))
    texts = requests.select(F.lower(F.col(text_col)).alias("_text")).where("_text is not null").distinct()
    stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.length("_text"), F.lit(1))),
                            lambda i: F.col("_text").substr(i, F.lit(shortest)))
    found = (texts.withColumn("start", F.explode(F.array_distinct(F.array_append(stretches, F.lit("")))))
             .join(phrases, "start").where(F.col("_text").contains(F.col("phrase"))))
    tags = found.groupBy("_text").agg(*[
        F.min(F.when(F.col("label_group") == g, F.col("first")))["label"].alias(f"{g}_label") for g in GROUPS])
    return requests.withColumn("_text", F.lower(F.col(text_col))).join(tags, "_text", "left").drop("_text")


def _cosine(a: Column, b: Column) -> Column:
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)) + F.lit(COSINE_EPS))


def nearest_label(requests: DataFrame, vocabulary: DataFrame, group: str,
                  threshold: float = SIMILARITY_THRESHOLD, emb_col: str = "embedding") -> DataFrame:
    """Adds ``<group>_best_cosine`` and ``<group>_nearest`` (label if cosine > threshold).

    The most similar prototype of the group wins; the lowest prototype_id on
    ties. Each distinct vector is compared with the vocabulary block by block,
    and only the best prototype of a block leaves its task.
    """
    protos = vocabulary.where(F.col("label_group") == group).select(
        "prototype_id", "label", F.col("embedding").cast("array<double>").alias("_proto"),
        F.pmod(F.xxhash64("prototype_id"), F.lit(VOCABULARY_BLOCKS)).alias("_block"))
    vectors = requests.select(F.col(emb_col).alias("_vector")).where("_vector is not null").distinct()
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(VOCABULARY_BLOCKS - 1).cast("long")))
    best = (vectors.withColumn("_block", blocks).join(protos, "_block")
            .select("_vector", F.struct(_cosine(F.col("_vector").cast("array<double>"), F.col("_proto")).alias("c"),
                                        (-F.col("prototype_id")).alias("nid"), "label").alias("_best"))
            .groupBy("_vector").agg(F.max("_best").alias("_best")))
    return (requests.join(best, F.col(emb_col) == F.col("_vector"), "left")
            .withColumns({f"{group}_best_cosine": F.col("_best.c"),
                          f"{group}_nearest": F.when(F.col("_best.c") > threshold, F.col("_best.label"))})
            .drop("_vector", "_best"))


def _money(num: Column, unit: Column) -> Column:
    mult = (F.when(unit.isin("lakh", "lakhs"), F.lit(1e5))
            .when(unit.isin("crore", "crores"), F.lit(1e7))
            .when(unit.isin("k", "thousand"), F.lit(1e3))
            .otherwise(F.lit(1.0)))
    digits = F.regexp_replace(num, ",", "")
    lead = F.regexp_extract(digits, r"^(\d+(\.\d*)?|\.\d+)", 1)
    value = F.when(lead != "", lead.try_cast("double"))
    return value * mult


_WS = r"[\s\x1c-\x1f]"


def _bound(t: Column, words: str) -> Column:
    pattern = rf"(?U)income{_WS}*({words}){_WS}*([\d,.]+){_WS}*(lakhs|lakh|crores|crore|k|thousand)?"
    found = F.regexp_extract(t, pattern, 2)
    unit = F.regexp_extract(t, pattern, 3)
    return F.when(found != "", _money(found, unit))


def extract_constraints(requests: DataFrame, text_col: str = "text") -> DataFrame:
    """limit_n, min_income, max_income, converted and applied read from the text.

    Negations are tested first, so 'not converted' gives 0 while 'unconverted'
    and 'not yet converted' contain 'converted' and give 1. An unreadable
    number is null.
    """
    t = F.lower(F.col(text_col))
    top = F.regexp_extract(t, rf"(?U)top{_WS}*(\d+)", 1)
    first = F.regexp_extract(t, rf"(?U)first{_WS}*(\d+)", 1)
    limit = F.when(top != "", top).when(first != "", first).try_cast("int")
    converted = F.when(t.contains("not converted"), F.lit(0)).when(t.contains("converted"), F.lit(1))
    applied = (F.when(t.contains("haven't applied") | t.contains("not applied") | t.contains("no applied"), F.lit(0))
               .when(t.contains("applied"), F.lit(1)))
    return requests.withColumns({
        "limit_n": limit,
        "min_income": _bound(t, "above|over|more than|greater than"),
        "max_income": _bound(t, "below|under|less than"),
        "converted": converted.cast("int"), "applied": applied.cast("int")})


def interpret_requests(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Non-blank requests with product, occupation and numeric constraints."""
    live = requests.where(F.col("text").isNotNull() & (strip_ws("text") != ""))
    tagged = tag_by_phrase(live, vocabulary)
    for g in GROUPS:
        tagged = nearest_label(tagged, vocabulary, g)
    return extract_constraints(tagged).withColumns({
        "product": F.coalesce("product_label", "product_nearest"),
        "occupation": F.coalesce("occupation_label", "occupation_nearest")})


_KEY_COLS = (("product", "preferred_product"), ("occupation", "occupation_type"),
             ("converted", "converted_flag"), ("applied", "applied_flag"))


def _key(values: list[Column]) -> Column:
    return F.concat_ws("\u0001", *values)


def match_requests(interpreted: DataFrame, leads: DataFrame,
                   default_limit: int = DEFAULT_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(top matches, match counts) for every interpreted request.

    Top matches: request_id, position, customer_id, rank for the first L
    matches by score descending then rank (L = limit_n if above 0, else 10).
    Counts: request_id, n_matches for requests with at least one match. No list of
    all matches is made: leads and income bounds are sorted together.
    """
    # Every lead under the 16 combinations of its own values and "any". A
    # lead with a null value is only listed under "any" for that column, so a
    # set constraint never matches a null.
    entries = []
    for mask in range(1 << len(_KEY_COLS)):
        parts, ok = [], F.lit(True)
        for bit, (_, lead_col) in enumerate(_KEY_COLS):
            if (mask >> bit) & 1:
                parts.append(F.lit(ANY))
            else:
                parts.append(F.col(lead_col).cast("string"))
                ok = ok & F.col(lead_col).isNotNull()
        entries.append(F.struct(_key(parts).alias("k"), ok.alias("ok")))
    keyed_leads = leads.select(
        "customer_id", "rank", F.coalesce(-F.col("lead_priority_score"), F.lit(float("inf"))).alias("highest_first"),
        F.col("estimated_monthly_income").cast("double").alias("value"),
        F.explode(F.filter(F.array(*entries), lambda e: e["ok"])).alias("e")).select(
        "customer_id", "highest_first", "rank", "value", F.col("e.k").alias("group"))

    # Requests with the same constraints are answered once, up to their largest limit.
    limit = F.when(F.col("limit_n") > 0, F.col("limit_n")).otherwise(F.lit(default_limit))
    key = _key([F.coalesce(F.col(rc).cast("string"), F.lit(ANY)) for rc, _ in _KEY_COLS])
    reqs = interpreted.select("request_id", limit.alias("_limit"),
                              F.struct(key.alias("key"), "min_income", "max_income").alias("wanted")).checkpoint()
    wanted = reqs.groupBy("wanted").agg(F.max("_limit").alias("best"))
    ranges = wanted.select(F.col("wanted").alias("range"), F.col("wanted.key").alias("group"),
                           F.col("wanted.min_income").alias("low"), F.col("wanted.max_income").alias("high"), "best")
    best, found = best_in_ranges(keyed_leads, ranges, ["highest_first", "rank"], "customer_id")
    top = (reqs.join(best, reqs["wanted"].eqNullSafe(best["range"])).where(F.col("position") <= F.col("_limit"))
           .select("request_id", F.col("position").cast("int"), "customer_id", "rank"))
    counts = reqs.join(found, reqs["wanted"].eqNullSafe(found["range"])).select("request_id", F.col("n").alias("n_matches"))
    return top, counts


def describe_request(product: Column, occupation: Column, min_income: Column, max_income: Column,
                     converted: Column, applied: Column) -> Column:
    """A readable list of the filters a request applies, joined by ', '."""
    parts = [
        F.when(product.isNotNull(), F.concat(product, F.lit(" loan"))),
        F.when(occupation.isNotNull(), F.regexp_replace(occupation, "_", " ")),
        F.when(min_income.isNotNull(), F.concat(F.lit("income above ₹"), grouped_amount(min_income))),
        F.when(max_income.isNotNull(), F.concat(F.lit("income below ₹"), grouped_amount(max_income))),
        F.when(converted == 1, F.lit("already converted")).when(converted == 0, F.lit("not yet converted")),
        F.when(applied == 1, F.lit("applied")).when(applied == 0, F.lit("haven't applied")),
    ]
    return F.concat_ws(", ", *parts)
