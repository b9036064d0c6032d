"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document is measured once (``vigil.llm.statistics``).  Documents that break a fixed
limit fail; the others are compared with their own kind.  For each language and source a
minimum-covariance-determinant (MCD) estimate gives the centre and the covariance of the
three quarters of its documents that lie closest together, and a document whose squared
Mahalanobis distance from that centre passes a chi-square limit is rejected.

The estimate is refined by concentration steps, each one grouped aggregation over all
documents: counts and sums per group and distance bin, then the nearest bins that hold
the wanted share.  No group is gathered in one task, and the per-group state is one row.
The diagonal of every covariance gets a floor, since most documents have no symbols at
all and such a statistic would otherwise have no variance.

Defined results for odd input: a NULL text counts as an empty one and fails the fixed
limits; NULL languages and sources form groups like any other value; groups with few
documents are pooled by language, then over the corpus, and a pool that is still small
rejects nobody; repeated rows get equal results; an empty table gives an empty result.
Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.inputs import read_corpus_table
from vigil.llm.statistics import text_statistics
from vigil.session import shared_root

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Transformed statistics; the constants in the ratios steady the values of short texts.
TRANSFORMED = (
    "ln(n_words)",
    "ln(n_distinct_words)",
    "ln((word_chars + 100.0) / (n_words + 20.0))",
    "ln(0.05 + n_symbols / (n_words + 20.0))",
    "sqrt(n_upper_words / (n_words + 20.0))",
    "ln(0.05 + n_stops / (n_words + 20.0))",
)
#: Least standard deviation of each of them.
FLOORS = (0.1, 0.1, 0.06, 0.15, 0.1, 0.15)
SIZE = len(TRANSFORMED)
LOWER = [(i, j) for i in range(SIZE) for j in range(i + 1)]
BINS_PER_E_FOLD = 8


def chi_square_share(x: float, freedom: int) -> float:
    """Share of a chi-square distribution below ``x``, by the series of the incomplete gamma function."""
    half, order = x / 2, freedom / 2
    term = math.exp(order * math.log(half) - half - math.lgamma(order + 1))
    total, n = 0.0, 0
    while term > 1e-16 or n < half:
        total, n = total + term, n + 1
        term *= half / (order + n)
    return min(total, 1.0)


def chi_square_limit(share: float, freedom: int) -> float:
    low, high = 1e-9, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _pooled_groups(rows: DataFrame, min_group: int) -> DataFrame:
    """``lang, source, pool``: a name for each pair's own group, its language's pool or the corpus pool."""
    cells = rows.groupBy("lang", "source").agg(F.count("*").alias("_n"))
    own = F.col("_n") >= min_group
    by_language = Window.partitionBy("lang")
    cells = cells.withColumn("_rest", F.sum(F.when(~own, F.col("_n"))).over(by_language))
    name = lambda *parts: F.to_json(F.array(*parts))
    return cells.select(
        "lang", "source",
        F.when(own, name(F.lit("source"), "lang", "source"))
        .when(F.col("_rest") >= min_group, name(F.lit("lang"), "lang"))
        .otherwise(name(F.lit("all"))).alias("pool"),
    )


def _inverted(groups: DataFrame) -> DataFrame:
    """Replace each group's covariance ``c_i_j`` by its inverse ``w`` (row by row) and its log-determinant.

    Sweeps every pivot of the matrix in turn, which leaves the negative inverse.
    """
    square = F.array(*(f"c_{max(i, j)}_{min(i, j)}" for i in range(SIZE) for j in range(SIZE)))
    kind = "struct<a:array<double>,log_det:double>"

    def sweep(state: Column, k: Column) -> Column:
        a = state["a"]
        pivot = F.get(a, k * (SIZE + 1))

        def swept(value: Column, at: Column) -> Column:
            i, j = F.floor(at / SIZE).cast("int"), at % SIZE
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(value - F.get(a, i * SIZE + k) * F.get(a, k * SIZE + j) / pivot)
            )

        return F.struct(F.transform(a, swept).alias("a"), (state["log_det"] + F.log(pivot)).alias("log_det")).cast(kind)

    start = F.struct(square.alias("a"), F.lit(0.0).alias("log_det")).cast(kind)
    done = F.aggregate(F.array(*(F.lit(k) for k in range(SIZE))), start, sweep)
    return groups.select(
        "pool", "n", "best", F.array(*(f"m_{i}" for i in range(SIZE))).alias("m"), F.inline(F.array(done)),
    ).select("pool", "n", "best", "m", F.expr("transform(a, x -> -x)").alias("w"), "log_det")


def _from_centre(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``y``, the offset of ``x`` from the centre of its group, and the squared Mahalanobis ``distance``."""
    terms = (f"{1 if i == j else 2} * y[{i}] * y[{j}] * w[{i * SIZE + j}]" for i, j in LOWER)
    return (
        rows.join(groups, "pool", how)
        .withColumn("y", F.expr("zip_with(x, m, (a, b) -> a - b)"))
        .withColumn("distance", F.expr(f"greatest({' + '.join(terms)}, 0D)"))
    )


def _start(rows: DataFrame) -> DataFrame:
    """Medians and spreads by quartiles, as independent statistics."""
    quartiles = rows.groupBy("pool").agg(
        F.count("*").alias("n"),
        *(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in range(SIZE)),
    )
    spread = lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) + FLOORS[i] ** 2
    return _inverted(quartiles.select(
        "pool", "n", F.lit(math.inf).alias("best"), *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(SIZE)),
        *((spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in LOWER),
    ))


def _concentrated(rows: DataFrame, groups: DataFrame, share: float) -> DataFrame:
    """One concentration step: centre and covariance of the ``share`` of each group nearest to its old centre."""
    factor = share / chi_square_share(chi_square_limit(share, SIZE), SIZE + 2)
    bins = _from_centre(rows, groups).groupBy(
        "pool", F.expr(f"floor(ln(distance + 1e-6) * {BINS_PER_E_FOLD})").alias("bin")
    ).agg(
        F.expr("count(*) AS k"), F.expr("first(n) AS n"), F.expr("first(m) AS m"), F.expr("first(best) AS best"),
        *(F.expr(f"sum(y[{i}]) AS s_{i}") for i in range(SIZE)),
        *(F.expr(f"sum(y[{i}] * y[{j}]) AS p_{i}_{j}") for i, j in LOWER),
    )
    before = F.sum("k").over(Window.partitionBy("pool").orderBy("bin")) - F.col("k")
    sums = bins.withColumn("before", before).where(F.col("before") < F.col("n") * share).groupBy("pool").agg(
        F.expr("sum(k) AS k"), F.expr("first(n) AS n"), F.expr("first(m) AS m"), F.expr("first(best) AS best"),
        *(F.expr(f"sum(s_{i}) AS s_{i}") for i in range(SIZE)),
        *(F.expr(f"sum(p_{i}_{j}) AS p_{i}_{j}") for i, j in LOWER),
    )
    floor = lambda i, j: FLOORS[i] ** 2 if i == j else 0.0
    return _inverted(sums.select(
        "pool", "n", "best", *(F.expr(f"m[{i}] + s_{i} / k AS m_{i}") for i in range(SIZE)),
        *(F.expr(f"(p_{i}_{j} / k - s_{i} / k * s_{j} / k) * {factor}D + {floor(i, j)}D AS c_{i}_{j}") for i, j in LOWER),
    ))


def robust_estimates(rows: DataFrame, share: float = 0.75, tolerance: float = 0.05) -> DataFrame:
    """MCD centre ``m`` and inverse covariance ``w`` for every ``pool`` of vectors ``x``.

    Steps go on for as long as one brings some group's log-determinant more than
    ``tolerance`` below its ``best`` so far; the floors bound it from below, so they end.
    """
    groups = _start(rows).checkpoint()
    while True:
        groups = _concentrated(rows, groups, share).checkpoint()
        if groups.where(F.col("log_det") >= F.col("best") - tolerance).count() == groups.count():
            return groups
        groups = groups.withColumn("best", F.least("best", "log_det"))


def apply_quality_rules(documents: DataFrame, min_group: int = 100, outlier_share: float = 1e-6) -> DataFrame:
    """Measure every row of ``documents`` (``doc_id, text, lang, source``) and decide whether it is kept.

    ``min_group``: documents a language and source need for an estimate of their own.
    ``outlier_share``: share of normally distributed documents that the limit would reject.
    Returns the statistics with ``base_failed``, ``kept`` and the squared ``distance``
    (NULL where the fixed limits decided or no estimate exists), one row for each input row.
    """
    shared_root(documents.sparkSession)
    measured = documents.select("doc_id", "lang", "source", F.inline(F.array(text_statistics(F.col("text")))))
    measured = measured.withColumn("base_failed", base_failed()).checkpoint()
    passed = measured.where(~F.col("base_failed"))
    pools = _pooled_groups(passed, min_group)
    vector = F.array(*(F.expr(x).cast("double") for x in TRANSFORMED))
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    rows = passed.join(pools, same(passed, pools)).select(
        "doc_id", *(c for c in measured.columns if c.startswith(("n_", "word_"))), "pool", vector.alias("x")
    ).checkpoint()
    groups = robust_estimates(rows.select("pool", "x"))
    judged = _from_centre(rows, groups.where(F.col("n") >= min_group), "left")
    limit = chi_square_limit(1 - outlier_share, SIZE)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        *columns, F.lit(False).alias("base_failed"),
        F.coalesce(F.col("distance") <= limit, F.lit(True)).alias("kept"), "distance",
    ).unionByName(measured.where("base_failed").select(
        *columns, "base_failed", F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"),
    ))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of the quality rules for each row of the ``documents`` table."""
    return apply_quality_rules(read_corpus_table(spark, root, "documents"))
