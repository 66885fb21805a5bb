"""Removal of boilerplate lines, judged by how common a line is within its own site.

The share of a site's pages that contain a line tells boilerplate from content:
menus and notices repeat over a site, content doesn't. Everything is built-in
column functions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RATIO = 0.1
MIN_PAGES = 3  # on two pages, a line may belong to two versions of one document
_BLANKS = " \t\r\x0b\x0c"


def url_host(url: str):
    """The lower-case host of a URL column, without a leading ``www.``."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), r"^www\.", "")


def drop_boilerplate_lines(documents: DataFrame, id_col: str = "doc_id", site_col: str = "source",
                           text_col: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text_col``; rows and other columns stay.

    A line, compared without surrounding white space, is boilerplate where it
    stands on at least ``min_pages`` pages of its site and on more than
    ``max_ratio`` of them. A page counts once for a line it repeats, and pages with
    equal texts count as one, so neither repeated rows nor copies make content look
    like boilerplate. Blank lines are never boilerplate. Rows with a null site or a null id keep their text, a
    null text stays null, and a text that is boilerplate throughout becomes
    empty. Rows that share an id lose the boilerplate of all of them.
    """
    lines = F.split(F.col(text_col), "\n")
    bare = lambda line: F.btrim(line, F.lit(_BLANKS))
    key = lambda line: F.xxhash64(bare(line))
    pages = documents.where(F.col(id_col).isNotNull() & F.col(site_col).isNotNull())
    pages = pages.select(F.col(id_col).alias("_id"), F.col(site_col).alias("_site"),
                         F.xxhash64(text_col).alias("_page"),
                         F.array_distinct(F.transform(F.filter(lines, lambda x: bare(x) != ""), key)).alias("_lines"))
    sizes = pages.groupBy("_site").agg(F.count_distinct("_page").alias("_pages"))
    placed = pages.select("_id", "_site", "_page", F.explode("_lines").alias("_line"))
    counts = placed.groupBy("_site", "_line").agg(F.count_distinct("_page").alias("_n")).where(F.col("_n") >= min_pages)
    common = (counts.join(sizes, "_site").where(F.col("_n") > F.lit(max_ratio) * F.col("_pages"))
              .select("_site", "_line"))
    # One short list per page that has boilerplate at all.
    found = placed.join(common, ["_site", "_line"]).groupBy("_id").agg(F.collect_set("_line").alias("_drop"))
    kept = F.array_join(F.filter(lines, lambda x: ~F.array_contains(found["_drop"], key(x)) | (bare(x) == "")), "\n")
    out = documents.join(found, documents[id_col] == found["_id"], "left")
    text = F.when(found["_drop"].isNull() | F.col(site_col).isNull(), F.col(text_col)).otherwise(kept)
    return out.select(*[text.alias(c) if c == text_col else documents[c] for c in documents.columns])
