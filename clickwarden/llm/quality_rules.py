"""Document quality rules whose cutoffs are chosen under a proven limit on false rejections.

Each document gets a few signals, all higher for worse text.  A rule rejects a
document if a signal is above its cutoff.  Cutoffs come from labelled documents:
within each stratum (language) a candidate is allowed only if an exact binomial
test shows that it rejects at most its share of ``max_false_rejection`` of the
good documents.  The tests of all strata, signals and candidates share the error
probability ``error`` (Bonferroni), so all limits hold together with probability
``1 - error``.  Of the allowed candidates the one that best separates the labels
is used; a stratum with too few labels for a proof rejects nothing by signals.

Everything is column expressions and aggregates; a document never leaves its row.

Defined results: a null or empty text has no words and fails the base rule; a null
stratum is a stratum of its own; without labels only the base rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.session import materialize
from clickwarden.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05
SIGNALS = ("symbol_share", "repeat_share", "duplicate_line_share", "upper_share")
CANDIDATES = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)

_BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"


def _windows(hashes: str, words: int, step: int) -> str:
    """SQL for the hash of each element with the ``words - 1`` ones that follow ``step`` apart."""
    later = ", ".join(f"get({hashes}, i + {k * step})" for k in range(1, words))
    return f"transform({hashes}, (x, i) -> xxhash64(x, {later}))"


def text_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without its text, with counts of words, signs, repeated lines and repeated windows."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    words = documents.select(
        *others, F.array_remove(F.split(text, _BLANK_RUN), "").alias("_words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_BLANKS)) != "").alias("_lines"))
    others += ["n_symbols", "n_upper"]
    hashed = words.select(
        *others, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_w1"))
    others += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    # Half windows first: a text without a repeated half has no repeated window, and most texts end here.
    half = REPEAT_WINDOW // 2
    halves = hashed.select(*others, F.slice(F.expr(_windows("_w1", half, 1)), F.lit(1), F.greatest(F.col("n_words") - (half - 1), F.lit(0)).cast("int")).alias("_half"))
    repeated = halves.select(*others, F.when(F.size(F.array_distinct("_half")) < F.size("_half"), F.col("_half")).alias("_half"))
    by_hash = repeated.select(*others, F.expr(
        f"sort_array(transform(slice({_windows('_half', 2, half)}, 1, greatest(cast(n_words as int) - {REPEAT_WINDOW - 1}, 0)), "
        "(x, i) -> struct(x as h, i as at)))").alias("_sorted"))
    places = by_hash.select(*others, F.expr(
        "sort_array(transform(filter(transform(_sorted, (s, i) -> struct(s.at as at, "
        "(s.h <=> get(_sorted, i - 1).h) or (s.h <=> get(_sorted, i + 1).h) as again)), s -> s.again), s -> s.at))").alias("_at"))
    covered = f"aggregate(transform(_at, (a, i) -> least({REPEAT_WINDOW}, coalesce(get(_at, i + 1) - a, {REPEAT_WINDOW}))), 0L, (n, x) -> n + x)"
    return places.select(*others, F.coalesce(F.expr(covered), F.lit(0).cast("long")).alias("n_repeat_words"))


def with_signals(measures: DataFrame) -> DataFrame:
    """Adds the base rule's outcome and the signals that cutoffs apply to."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return measures.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"), share("n_upper", "word_chars").alias("upper_share"))


def binomial_tail(k: str, n: str, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p), summed in logarithms; 1 where k is not below n * p."""
    step = f"acc.term + ln(({n} - i + 1) / i) + ln({p!r} / (1 - {p!r}))"
    total = f"greatest(acc.total, {step}) + ln(1 + exp(-abs(acc.total - ({step}))))"
    return F.expr(f"case when {k} >= {n} * {p!r} then 1.0D else exp(aggregate(if({k} > 0, sequence(1L, {k}), array()), "
                  f"named_struct('term', {n} * ln(1 - {p!r}), 'total', {n} * ln(1 - {p!r})), "
                  f"(acc, i) -> named_struct('term', {step}, 'total', {total})).total) end")


def choose_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """One row per ``stratum`` with a cutoff for each signal, null where none is proven.

    ``labelled``: ``stratum``, ``good`` (boolean) and the signals.
    """
    cutoffs = F.array(*map(F.lit, CANDIDATES))
    levels = labelled.select("stratum", "good", F.explode(F.array(*(
        F.struct(F.lit(s).alias("signal"), sum((F.col(s) > c).cast("int") for c in CANDIDATES).alias("above")) for s in SIGNALS)))).select(
        "stratum", "good", "col.*").groupBy("stratum", "signal", "above").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counts = levels.select("*", F.posexplode(cutoffs)).groupBy("stratum", "signal", F.col("col").alias("cutoff")).agg(
        F.sum("good").alias("n_good"), F.sum(F.when(F.col("above") > F.col("pos"), F.col("good")).otherwise(0)).alias("good_out"),
        F.sum(F.when(F.col("above") > F.col("pos"), F.col("bad")).otherwise(0)).alias("bad_out"))
    tests = labelled.select("stratum").distinct().count() * len(SIGNALS) * len(CANDIDATES)
    proven = counts.filter(
        (binomial_tail("good_out", "n_good", max_false_rejection / len(SIGNALS)) <= error / max(tests, 1))
        & (F.col("bad_out") > F.col("good_out")))
    best = F.max_by("cutoff", F.struct(F.col("bad_out") - F.col("good_out"), "cutoff"))
    return proven.groupBy("stratum").pivot("signal", list(SIGNALS)).agg(best).select(
        "stratum", *(F.col(s).alias(f"{s}_cutoff") for s in SIGNALS))


def judge_documents(documents: DataFrame, labels: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id",
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document's measures, signals and whether it is ``kept``, with its columns in ``carry``.

    ``labels`` holds ``id_col`` and ``quality`` (1 good, 0 bad).
    """
    rows = documents.select(F.col(id_col), *carry, "text", F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    judged = materialize(with_signals(text_measures(rows)), "quality-signals")
    good = labels.filter("quality is not null").groupBy(id_col).agg((F.min("quality") == 1).alias("good"))
    # Written, so that Spark sees their size and sends them to the documents instead of gathering each stratum in one task.
    cutoffs = materialize(choose_cutoffs(judged.filter(~F.col("base_failed")).join(good, id_col)), "quality-cutoffs")
    rejected = F.lit(False)
    for signal in SIGNALS:
        rejected |= F.coalesce(F.col(signal) > F.col(f"{signal}_cutoff"), F.lit(False))
    return judged.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, sign and repetition counts of every document and whether the quality rules keep it."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *SIGNALS)
