"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects documents whose measure exceeds a cutoff.  A cutoff is used
only if labelled good documents show, with a stated confidence over all rules,
strata and cutoffs together, that it rejects few good documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.session import read_table, workspace

SPACES = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Per rule, the cutoffs that may be certified, strictest first.
CUTOFFS = {
    "symbol_ratio": (0.02, 0.05, 0.1, 0.2),
    "dup_line_ratio": (0.05, 0.1, 0.2, 0.3, 0.5),
    "repeat_ratio": (0.02, 0.05, 0.1, 0.2, 0.3),
    "long_word_ratio": (12.0, 15.0, 20.0, 30.0),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """64-bit hashes of all three-word windows, in order."""
    return F.when(F.size(words) < 4, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, the first occurrence included.

    Most texts repeat no window, which the set of hashes shows.  For the
    others, sorting (hash, position) brings equal windows together, and the
    words under their starts are counted from left to right.
    """
    def starts(placed):
        near = F.transform(placed, lambda x, k: F.when(
            F.coalesce(F.get(placed, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(placed, k + 1)["h"] == x["h"], F.lit(False)), x["i"]))
        return F.array_sort(F.array_compact(near))

    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = F.aggregate(
        _let(placed, starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + 3 - F.greatest(s, a["end"])).alias("n"), (s + 3).alias("end")), lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts per text that quality rules use; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    inner = F.btrim(text, F.lit(SPACES))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BETWEEN_WORDS))
    return docs.select(
        id_col, *keep,
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), F.size(F.array_distinct(x)).alias("n_distinct"))).alias("lines"),
        _let(words, lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), _let(
            _window_hashes(ws), _repeated_words).cast("long").alias("n_repeat_words"))).alias("words"),
    ).select(id_col, *keep, "words.n_words", "word_chars", "n_symbols", "lines.n_lines",
             (F.col("lines.n_lines") - F.col("lines.n_distinct")).cast("long").alias("n_dup_lines"), "words.n_repeat_words")


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms so that large n don't underflow."""
    odds = F.lit(p / (1 - p))

    def step(a, i):
        term = a["term"] + F.log((n - i + 1) / i * odds)
        high = F.greatest(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log(F.exp(a["sum"] - high) + F.exp(term - high))).alias("sum"))

    first = n * F.log(F.lit(1 - p))
    steps = F.when(k < 1, F.array().cast("array<bigint>")).otherwise(F.sequence(F.lit(1).cast("long"), k.cast("long")))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), step, lambda a: F.exp(a["sum"]))


def certified_cutoffs(measures: DataFrame, good: DataFrame, stratum: str, max_rejected: float = 0.01,
                      error: float = 0.05, id_col: str = "doc_id") -> DataFrame:
    """Per stratum and rule, the strictest cutoff that provably rejects few good documents.

    With n good documents of which a cutoff rejects k, the exact binomial test
    accepts it if k or fewer rejections had at most the allowed probability
    when a share ``max_rejected`` was rejected.  That probability is ``error``
    divided by the number of all tests (Bonferroni).

    Strata with so few labelled documents that no cutoff could pass, even
    without a rejection, are tested together as one.  If they are too few
    together as well, the smallest of the other strata joins them.  A stratum
    without any labelled good document gets no cutoff.
    """
    held = measures.join(good.select(id_col).distinct(), id_col, "left_semi")
    rejected = {f"{rule}_{i}": (rule, cut) for rule, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)}
    counts = held.groupBy(stratum).agg(F.count("*").alias("n"), *[
        F.count_if(F.col(rule) > cut).alias(name) for name, (rule, cut) in rejected.items()]).checkpoint()
    # Pooling only lowers the number of tests, so the number before it is safe.
    allowed = F.lit(error) / counts.agg((F.count("*") * len(rejected)).alias("m")).scalar()

    def too_few(n):
        return n * F.log(F.lit(1 - max_rejected)) > F.log(allowed)

    sized = counts.withColumn("few", too_few(F.col("n")))
    pool = sized.agg(F.sum(F.when(F.col("few"), F.col("n"))).alias("pool_n"),
                     F.min(F.when(~F.col("few"), F.struct("n", F.col(stratum).alias("name")))).alias("next"))
    pooled = F.col("few") | (too_few(F.col("pool_n")) & (F.col(stratum) == F.col("next.name")))
    groups = (sized.crossJoin(F.broadcast(pool)).groupBy(F.when(pooled, F.lit(None)).otherwise(F.col(stratum)).alias("own"))
              .agg(F.collect_list(stratum).alias("strata"), F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in rejected]))
    tests = groups.select("strata", "n", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(float(cut)).alias("cutoff"), F.col(name).alias("k"))
        for name, (rule, cut) in rejected.items()])).alias("t")).select("strata", "n", "t.*")
    # A rejected share at or above the limit can't pass, so its tail is never summed.
    passed = (F.col("k") < F.col("n") * max_rejected) & (
        binomial_tail(F.col("n"), F.when(F.col("k") < F.col("n") * max_rejected, F.col("k")).otherwise(0), max_rejected) <= allowed)
    return tests.where(passed).groupBy("strata").agg(*[
        F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cut") for rule in CUTOFFS]).select(
        F.explode("strata").alias(stratum), *[f"{rule}_cut" for rule in CUTOFFS])


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Measure every whole text and keep those that pass the fixed rules and the certified cutoffs.

    Fixed rules reject texts of fewer than 50 words, and texts more than half
    of whose words lie in repeated three-word windows (``base_failed``).
    ``labels`` marks good documents with 1; null labels and null ids are
    ignored.  Documents of a null stratum form a stratum of their own.
    """
    workspace(docs.sparkSession)
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = (text_measures(docs.withColumn("stratum", F.coalesce(F.col(stratum), F.lit(""))), id_col, text_col, ("stratum",))
                .withColumns({"symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
                              "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
                              "repeat_ratio": F.col("n_repeat_words") / words,
                              "long_word_ratio": F.col("word_chars") / words})
                .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
                .checkpoint())
    cuts = certified_cutoffs(measured.where("not base_failed"), labels.where(F.col(label_col) == 1), "stratum", id_col=id_col)
    beyond = F.lit(False)
    for rule in CUTOFFS:
        beyond = beyond | F.coalesce(F.col(rule) > F.col(f"{rule}_cut"), F.lit(False))
    return measured.join(cuts, "stratum", "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~beyond).alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts on all documents, certified on the labelled ones."""
    return quality_verdicts(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
