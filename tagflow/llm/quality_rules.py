"""Rule-based text quality: basic rules and a robust multivariate outlier test.

The outlier test compares each text with its peers, the texts of the same
language and source. Four statistics are transformed so that ordinary texts
scatter evenly; their centre and covariance are estimated by minimum
covariance determinant, which fits only the most central part of a group and
so isn't moved by the junk it is meant to find. Texts at too large a
Mahalanobis distance are rejected.

Null and blank texts have no words and fail the basic rules. Null languages
and sources are groups of their own. All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables
from tagflow.llm.arrays import SPACES, indexes, let, words

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Statistics of the outlier test, with the smallest scatter that counts as a
#: real difference; it keeps a statistic that is nearly constant in a group from rejecting on trifles.
STATISTICS = {"x_symbols": 0.06, "x_repeats": 0.15, "x_upper": 0.06, "x_length": 0.12}
#: Share of a group that the estimates are fitted on.
CORE_SHARE = 0.7
CONCENTRATION_STEPS = 3
#: Groups smaller than this are judged with the other small groups of their language.
LEAST_GROUP = 50
#: Chi-squared quantiles for four statistics: the median, and the level that one ordinary text in ten thousand exceeds.
MEDIAN_DISTANCE = 3.357
MOST_DISTANCE = 23.5


def removed(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(tokens: Column) -> Column:
    """Number of words inside windows of eight words that occur more than once in the text."""
    empty = F.array().cast("array<bigint>")

    def joined(h: Column, step: int) -> Column:
        n = F.size(h) - step
        return F.when(n > 0, F.zip_with(F.slice(h, 1, n), F.slice(h, step + 1, n), lambda a, b: F.xxhash64(a, b))).otherwise(empty)

    def covered(windows: Column) -> Column:
        """Windows are sorted with their places, so equal ones are neighbours."""
        entries = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(entries, lambda s: F.filter(F.transform(indexes(F.size(s)), lambda k: F.when(
            (F.get(s, k)["h"] == F.get(s, k - 1)["h"]) | (F.get(s, k)["h"] == F.get(s, k + 1)["h"]), F.get(s, k)["i"])), lambda i: i.isNotNull()))
        return let(F.sort_array(twice), lambda at: F.aggregate(indexes(F.size(at)), F.lit(0), lambda total, k: total + F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, k + 1) - F.get(at, k), F.lit(REPEAT_WINDOW)))))

    one = F.transform(tokens, lambda w: F.xxhash64(w))
    count = let(one, lambda a: let(joined(a, 1), lambda b: let(joined(b, 2), lambda c: let(
        joined(c, 4), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))))
    return F.when(F.size(tokens) > REPEAT_WINDOW, count).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules use."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    counts = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return F.struct(
        counts.alias("words"),
        (F.length(text) - removed(text, SPACES)).cast("long").alias("word_chars"),
        removed(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        removed(text, UPPER).alias("n_upper"))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts, the verdict of the basic rules and the transformed statistics, without the text."""
    rest = [c for c in docs.columns if c != text]
    wide = docs.select(*rest, text_statistics(F.col(text)).alias("s")).select(
        *rest, "s.words.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.words.n_repeat_words", "s.n_upper")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    chars = F.col("word_chars") + 100
    return (wide.withColumn("base_failed", failed)
            .withColumn("x_symbols", F.sqrt(F.col("n_symbols") / chars))
            .withColumn("x_repeats", F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 20)))
            .withColumn("x_upper", F.sqrt(F.col("n_upper") / chars))
            .withColumn("x_length", F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20))))


def with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor f_i_j of the covariance v_i_j of each row."""
    k = len(STATISTICS)
    for i in range(k):
        for j in range(i + 1):
            rest = F.col(f"v_{i}_{j}") - sum((F.col(f"f_{i}_{m}") * F.col(f"f_{j}_{m}") for m in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"f_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}"))
    return estimates.drop(*[f"v_{i}_{j}" for i in range(k) for j in range(i + 1)])


def with_distance(texts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each text from its peers' centre."""
    joined = texts.join(estimates, "peers")
    for i, name in enumerate(STATISTICS):
        known = sum((F.col(f"f_{i}_{m}") * F.col(f"z_{m}") for m in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", (F.col(name) - F.col(f"c_{i}") - known) / F.col(f"f_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(STATISTICS))), F.lit(0.0))
    return joined.select(*texts.columns, total.alias("distance"))


def first_estimates(texts: DataFrame) -> DataFrame:
    """Medians and quartile ranges of each statistic, without correlations."""
    quartiles = texts.groupBy("peers").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in STATISTICS])
    names, out = list(STATISTICS), {}
    for i, x in enumerate(names):
        out[f"c_{i}"] = F.col(x)[1]
        spread = (F.col(x)[2] - F.col(x)[0]) / 1.349
        for j in range(i + 1):
            out[f"v_{i}_{j}"] = spread * spread + STATISTICS[x] ** 2 if i == j else F.lit(0.0)
    return with_factor(quartiles.withColumns(out).drop(*names))


def concentrate(texts: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: mean and covariance of the most central share of each group."""
    placed = with_distance(texts, estimates)
    edge = placed.groupBy("peers").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge"))
    core, names = placed.join(edge, "peers").where("distance <= edge"), list(STATISTICS)
    sums = [F.avg(x).alias(f"c_{i}") for i, x in enumerate(names)]
    for i, x in enumerate(names):
        sums += [(F.covar_pop(x, y) + (STATISTICS[x] ** 2 if i == j else 0.0)).alias(f"v_{i}_{j}") for j, y in enumerate(names[:i + 1])]
    return with_factor(core.groupBy("peers").agg(*sums))


def judge(docs: DataFrame, stages: tables.Stages, text: str = "text") -> DataFrame:
    """``docs`` (with lang and source) without the text, with all counts, base_failed, distance and kept."""
    texts = with_statistics(docs, text).withColumn("own", F.to_json(F.struct("lang", "source")))
    texts = stages.keep(texts, "statistics")
    sizes = texts.where("not base_failed").groupBy("own").agg((F.count("*") >= LEAST_GROUP).alias("large"))
    texts = texts.join(sizes, "own", "left").withColumn(
        "peers", F.when(F.col("large"), F.col("own")).otherwise(F.to_json(F.struct("lang")))).drop("own", "large")
    judged = texts.where("not base_failed")
    estimates = stages.keep(first_estimates(judged), "estimates")
    for _ in range(CONCENTRATION_STEPS):
        estimates = stages.keep(concentrate(judged, estimates), "estimates")
    placed = with_distance(judged, estimates)
    scale = placed.groupBy("peers").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE).alias("scale"))
    placed = placed.join(scale, "peers").withColumn("distance", F.col("distance") / F.col("scale")).drop("scale")
    failed = texts.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return placed.unionByName(failed).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE)).drop("peers")


def text_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = tables.documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    return judge(docs, tables.Stages(spark, "quality-rules")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
