"""Cross-site line deduplication: remove boilerplate, keep one copy of each line.

A line is boilerplate when it stands on many different sites. Per line hash a
HyperLogLog sketch of its sites is built on every task and merged by grouping, so
a line that is everywhere costs no more than any other. Where the estimate is
within its error of the limit, the sites are counted exactly. Boilerplate lines
stay in the document with the smallest key that has them, so that syndicated
articles lose their repeats and not their only copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import staged

SKETCH_BITS = 10  # 1,024 registers: a standard error of about 3%
MARGIN = 0.15  # estimates this close to the limit are checked by an exact count


def line_key(line: Column) -> Column:
    """96 bits that identify a line apart from outer white space."""
    trimmed = F.btrim(line, F.lit(" \t\x0b\x0c\r"))
    return F.struct(F.xxhash64(trimmed).alias("h"), F.hash(trimmed).alias("g"))


def _blank(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) == 0


def boilerplate_lines(lines: DataFrame, sites: int) -> DataFrame:
    """(line, keeper) of lines (key, site, line) on at least ``sites`` different sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("about"), F.min("key").alias("keeper"))
    likely = staged(spread.where(F.col("about") >= sites * (1 - MARGIN)), "boilerplate-candidates")
    near = likely.where(F.col("about") <= sites * (1 + MARGIN))
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= sites))
    sure = likely.where(F.col("about") > sites * (1 + MARGIN)).select("line", "keeper")
    return sure.unionByName(near.join(exact, "line").select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                       *, sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, all columns and rows kept.

    Lines are compared without outer white space; blank lines are never removed.
    A null site counts as no site, null and empty texts stay as they are, and a row
    whose key is null keeps its lines. Rows that repeat a key are one document. A
    document made of boilerplate only is left with an empty text.
    """
    key_and_text = [F.col(key).alias("key"), F.xxhash64(text).alias("version")]  # a key may have several texts
    places = docs.select(*key_and_text, F.col(site).cast("string").alias("site"),
                         F.posexplode(F.split(F.col(text), "\n")).alias("place", "value"))
    lines = staged(places.where(~_blank(F.col("value")))
                   .select("key", "version", "site", "place", line_key(F.col("value")).alias("line")), "line-sites")
    found = boilerplate_lines(lines, sites)
    names = {"key", "version", "cut"}
    prefix = "_"
    while any(f"{prefix}{n}" in docs.columns for n in names):
        prefix += "_"
    cut = (lines.join(found, "line").where(F.col("key") != F.col("keeper")).groupBy("key", "version")
           .agg(F.collect_list("place").alias("cut")).withColumnsRenamed({n: f"{prefix}{n}" for n in names}))
    # Splitting once and picking the other places by number takes time in proportion to the text.
    kept = F.transform(F.array(F.split(F.col(text), "\n")), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(f"{prefix}cut")), lambda i: parts[i]), "\n"))[0]
    same = (docs[key] == cut[f"{prefix}key"]) & (F.xxhash64(docs[text]) == cut[f"{prefix}version"])
    return docs.join(cut, same, "left").select(
        *[F.when(F.col(f"{prefix}cut").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else docs[c] for c in docs.columns])
