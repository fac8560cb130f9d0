"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Every document gets a few statistics of its words, signs and repeats. Documents
within the fixed limits are compared with others of their language and source:
the minimum-covariance-determinant estimate gives centre and spread of the most
concentrated part of the group, which junk cannot pull, and documents far from
it by Mahalanobis distance are rejected.

All of it is built-in column functions and grouped sums. A concentration step
sorts each group's documents into bins of distance and adds up the bins until
they hold the wanted share, so no group is ever gathered or sorted in one task.
Steps run from three fixed starts; the smallest determinant wins and goes on until
it falls no further. Statistics are whole numbers (thousandths), which makes
the sums exact and the verdicts the same in every run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import staged

SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ("symbols", "word_length", "repeats", "capitals", "marks")
#: Median and 99.9th percentile of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN, CHI2_CUTOFF = 4.351, 20.515
#: Smallest spread of each statistic, in thousandths: less is no sign of junk.
LEAST_SPREAD = 60.0
#: Few documents say little about spread: with so many its smallest square doubles, with fewer it grows further.
WIDER_BELOW = 600.0
#: Documents of one pool meet its estimate in so many parts, so that no large pool lands in one task.
PARTS = 32
BINS_PER_DOUBLING = 16


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words inside any run of ``window`` words that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = bound(placed, lambda s: F.filter(s, lambda x, k: (
            (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    return F.when(F.size(words) < window, F.lit(0)).otherwise(
        bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def text_statistics(text: Column) -> Column:
    """A struct of whole-number statistics of a text; a null text counts as empty."""
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.regexp_count(value, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
            F.regexp_count(value, F.lit(r"[.,;:!?]")).cast("bigint").alias("n_marks"))

    return bound(F.array_remove(F.split(value, SPACE), ""), of)


def _vector() -> list[Column]:
    """The transformed statistics, in thousandths."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    values = (F.asinh(F.col("n_symbols") * 20 / chars), F.log(chars / words),
              F.asinh(F.col("n_repeat_words") / words), F.asinh(F.col("n_capitals") * 10 / chars),
              F.asinh(F.col("n_marks") / words))
    return [F.round(v * 1000).cast("bigint").alias(f) for v, f in zip(values, FEATURES)]


def _squared_distance(scored: DataFrame) -> DataFrame:
    """Add ``d2``: the Mahalanobis distance to the joined estimate, by forward substitution."""
    terms: list[str] = []
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        scored = scored.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
        terms.append(f"z{i} * z{i}")
    return scored.withColumn("d2", F.expr(" + ".join(terms))).drop(*[f"z{i}" for i in range(len(FEATURES))])


P = range(len(FEATURES))
PAIRS = [(i, j) for i in P for j in range(i + 1)]
SUMS = ["n", *[f"s{i}" for i in P], *[f"q{i}{j}" for i, j in PAIRS]]


def _sums() -> list[Column]:
    """Rows, sums and sums of products of the statistics: exact, whatever the order of rows."""
    return [F.count(F.lit(1)).alias("n"), *[F.sum(FEATURES[i]).alias(f"s{i}") for i in P],
            *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q{i}{j}") for i, j in PAIRS]]


def _in_parts(small: DataFrame) -> DataFrame:
    return small.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _factors(core: DataFrame) -> DataFrame:
    """Mean, Cholesky factor of the covariance and logarithm of its determinant, from sums."""
    found = core.select("pool", "start", "n", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in P],
                        *[f"q{i}{j}" for i, j in PAIRS])
    least = LEAST_SPREAD ** 2 * (1 + WIDER_BELOW / F.col("n"))
    for i, j in PAIRS:
        rest = F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        rest = F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if i == j else rest / F.col(f"l{j}{j}")
        found = found.withColumn(f"l{i}{j}", rest)
    size = sum((2 * F.log(f"l{i}{i}") for i in P[1:]), 2 * F.log("l00"))
    return found.withColumn("log_det", F.round(size, 6)).drop("n", *[f"q{i}{j}" for i, j in PAIRS])


def _binned(vectors: DataFrame, estimate: DataFrame, *sums: Column) -> DataFrame:
    """Sums per pool, start and bin of distance, with the rows of nearer bins (``below``) and of all (``total``)."""
    scored = _squared_distance(vectors.join(_in_parts(estimate), ["pool", "part"]))
    # Distances under 2^-10 share a bin.
    nth = F.floor(F.log2(F.greatest("d2", F.lit(2.0 ** -10))) * BINS_PER_DOUBLING)
    binned = scored.groupBy("pool", "start", nth.alias("bin")).agg(*sums)
    all_bins = Window.partitionBy("pool", "start")
    return binned.withColumns({"below": F.sum("n").over(all_bins.orderBy("bin")) - F.col("n"),
                               "total": F.sum("n").over(all_bins)})


def _concentrated(vectors: DataFrame, estimate: DataFrame, share: float) -> DataFrame:
    """One concentration step: the estimate over the nearest ``share`` of each pool.

    The last bin counts with the part of it that is needed, so that all cores are equally
    large and their determinants can be compared.
    """
    wanted = F.col("total") * share - F.col("below")
    whole, last = F.col("n") <= wanted, (F.col("n") > wanted) & (wanted > 0)
    return _factors(_binned(vectors, estimate, *_sums()).groupBy("pool", "start").agg(*[
        (F.coalesce(F.sum(F.when(whole, F.col(c))), F.lit(0))
         + F.coalesce(F.max(F.when(last, F.col(c) * (wanted / F.col("n")))), F.lit(0.0))).alias(c) for c in SUMS]))


def _medians(counts: DataFrame) -> DataFrame:
    """(pool, i, middle): the exact lower median of each statistic, from rows per value."""
    values = Window.partitionBy("pool", "i")
    return (counts.withColumns({"upto": F.sum("n").over(values.orderBy("v")), "total": F.sum("n").over(values)})
            .where(F.col("upto") * 2 >= F.col("total")).groupBy("pool", "i").agg(F.min("v").alias("middle")))


def _starts(vectors: DataFrame) -> DataFrame:
    """Three first estimates per pool: medians and deviations, all documents, and directions from the median."""
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f).alias("v")) for i, f in enumerate(FEATURES)]))
    counts = vectors.select("pool", value.alias("x")).groupBy("pool", "x.i", "x.v").agg(F.count(F.lit(1)).alias("n"))
    middles = _medians(counts)
    away = (counts.join(middles, ["pool", "i"]).groupBy("pool", "i", F.abs(F.col("v") - F.col("middle")).alias("v"))
            .agg(F.sum("n").alias("n")))
    both = middles.join(_medians(away).withColumnRenamed("middle", "away"), ["pool", "i"])
    plain = both.groupBy("pool").agg(
        *[F.max(F.when(F.col("i") == i, F.col("middle"))).cast("double").alias(f"m{i}") for i in P],
        *[F.greatest(F.max(F.when(F.col("i") == i, F.col("away"))) * 1.4826, F.lit(LEAST_SPREAD)).alias(f"w{i}")
          for i in P])
    plain = staged(plain, "quality-start")
    diagonal = plain.select("pool", F.lit(0).alias("start"), *[f"m{i}" for i in P], *[
        (F.col(f"w{i}") if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i, j in PAIRS], F.lit(0.0).alias("log_det"))
    everything = _factors(vectors.groupBy("pool", F.lit(1).alias("start")).agg(*_sums()))
    # Every document counts only with its direction, so distant ones can't turn the estimate.
    scaled = vectors.join(_in_parts(plain), ["pool", "part"]).select(
        "pool", *[((F.col(f) - F.col(f"m{i}")) / F.col(f"w{i}")).alias(f) for i, f in enumerate(FEATURES)])
    length = F.greatest(F.sqrt(sum((F.col(f) * F.col(f) for f in FEATURES[1:]), F.col(FEATURES[0]) * F.col(FEATURES[0]))),
                        F.lit(1e-9))
    signs = scaled.select("pool", *[F.round(F.col(f) / length * 1000).cast("bigint").alias(f) for f in FEATURES])
    turned = (_factors(signs.groupBy("pool", F.lit(2).alias("start")).agg(*_sums())).drop(*[f"m{i}" for i in P])
              .join(plain, "pool").select("pool", "start", *[f"m{i}" for i in P], *[
                  (F.col(f"l{i}{j}") * F.col(f"w{i}")).alias(f"l{i}{j}") for i, j in PAIRS], "log_det"))
    return diagonal.unionByName(everything).unionByName(turned)


def robust_estimates(vectors: DataFrame, share: float = 0.75, most_steps: int = 20) -> DataFrame:
    """One row per pool: mean (m0..), Cholesky factor (l00..) and log_det of its most concentrated ``share``.

    ``vectors`` holds pool, part (any number from 0 to PARTS - 1) and the statistics. After
    two steps from every start each pool goes on with its smallest determinant, until
    none falls by a hundredth any more or ``most_steps`` have been made.
    """
    tried = staged(_concentrated(vectors, _starts(vectors), share), "quality-estimate")
    tried = _concentrated(vectors, tried, share)
    columns = tried.columns[1:]
    best = tried.groupBy("pool").agg(F.min_by(F.struct(*columns), F.struct("log_det", "start")).alias("best"))
    best = staged(best.select("pool", "best.*"), "quality-estimate")
    for _ in range(most_steps - 2):
        before = best.select("pool", F.struct(*columns).alias("old"))
        falls = F.col("log_det") < F.col("old.log_det") - 0.01
        step = staged(_concentrated(vectors, best, share).join(before, "pool").select("pool", falls.alias("falls"), *[
            F.when(falls, F.col(c)).otherwise(F.col(f"old.{c}")).alias(c) for c in columns]), "quality-estimate")
        best = step.drop("falls")
        if step.where("falls").isEmpty():
            break
    return best


def _with_pools(stats: DataFrame, least: int) -> DataFrame:
    """Add ``pool``: language and source, a language's small sources together, or 0 where these are few too."""
    count = stats.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    own = count.where(F.col("n") >= least).select("lang", "source", F.xxhash64("lang", "source", F.lit(2)).alias("own"))
    shared = (count.where(F.col("n") < least).groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .select("lang", F.xxhash64("lang", F.lit(1)).alias("shared")))
    return (stats.join(_in_parts(own), ["lang", "source", "part"], "left").join(_in_parts(shared), ["lang", "part"], "left")
            .withColumn("pool", F.coalesce("own", "shared", F.lit(0))).drop("own", "shared"))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     source: str = "source", *, core_share: float = 0.75,
                     least_pool: int = 60, cutoff: float = CHI2_CUTOFF) -> DataFrame:
    """One row per row of ``docs``: (``key``, statistics, base_failed, distance, kept).

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated
    8-word runs. Other documents are rejected when their squared robust distance
    is over ``cutoff``. Null languages and sources are groups like any other. Sources
    with fewer than ``least_pool`` documents are pooled within their language; where
    these are few as well, documents are compared with all documents. Null and empty texts
    fail the limits and have no distance. Repeated rows and null keys keep their rows; other
    columns are not read.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = staged(
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                    F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                    text_statistics(F.col(text)).alias("s"))
        .select("key", "lang", "source", "s.*").withColumn("base_failed", failed)
        .select("*", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part"), *_vector()),
        "quality-statistics")
    placed = _with_pools(stats, least_pool)
    pools = F.explode(F.array_distinct(F.array("pool", F.lit(0).cast("bigint"))))  # pool 0 compares with all documents
    vectors = staged(placed.where(~F.col("base_failed")).select(pools.alias("pool"), "part", *FEATURES), "quality-vectors")
    estimate = robust_estimates(vectors, core_share)
    # The core is narrower than the whole: scale distances so that their median is as expected.
    half = _binned(vectors, estimate, F.count(F.lit(1)).alias("n")).where(F.col("below") * 2 < F.col("total"))
    scale = half.groupBy("pool").agg(
        (F.pow(F.lit(2.0), (F.max("bin") + 0.5) / BINS_PER_DOUBLING) / CHI2_MEDIAN).alias("scale"))
    judged = _in_parts(estimate.join(scale, "pool"))
    scored = _squared_distance(placed.join(judged, ["pool", "part"], "left"))
    distance = F.when(~F.col("base_failed"), F.col("d2") / F.greatest("scale", F.lit(1.0)))
    return (scored.withColumn("distance", distance)
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept")))
