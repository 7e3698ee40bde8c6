"""Document quality rules whose limits adapt to each language and source.

Every document is measured once.  Mergeable quantile sketches of the measures
are built per (language, source), merged upwards into sketches per language
and for the whole corpus, and turned into limits: the middle half of a group's
values, widened on both sides.  A group's quartiles are blended with its
language's, and those with the whole corpus's, by the number of documents, so
that limits follow a group more closely the more is known of it.  Documents are
then joined with their group's limits and judged.

Defined cases: a null text counts as empty; documents that fail the base rules
(too few words, too much repetition) are rejected and add nothing to the
sketches; null languages and sources form groups of their own; where nothing was sketched, the base rules decide
alone.  Repeated rows are judged alike.  Measures are kept in one struct
column, so other columns of the input may have any names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import SPACE, staged, words
from railyard.operators.common import broadcast_if_small

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = r"[^#*$%&|<>]+"

# Per measure: whether low values are also suspect, and the least spread
# assumed, so that a group whose values hardly vary keeps some tolerance.
LIMITED = {
    "symbols_per_word": (False, 0.04),
    "word_length": (True, 0.25),
    "dup_line_share": (False, 0.12),
    "repeat_share": (False, 0.07),
}
# Limits lie this many interquartile ranges outside the quartiles.
REACH = 4.0


def measure(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Add a struct column with the counts of one document's text: n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, and the
    ratios the limits apply to.

    Repeated windows are found by the 64-bit hashes of their words.  Texts
    without any repeated window, nearly all of them, skip the sort that finds
    which words the repeated windows cover."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    step = docs.withColumn(
        out,
        F.struct(
            F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("words"),
            F.length(F.regexp_replace(body, f"[{SPACE}]+", "")).alias("word_chars"),
            F.length(F.regexp_replace(body, SYMBOLS, "")).alias("n_symbols"),
            lines.alias("lines"),
        ),
    )
    q = F.col(out)
    n_words = F.size(q["words"])
    starts = F.when(n_words >= WINDOW, F.sequence(F.lit(1), n_words - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    step = step.withColumn(
        out,
        F.struct(
            n_words.cast("long").alias("n_words"),
            q["word_chars"].cast("long").alias("word_chars"),
            q["n_symbols"].cast("long").alias("n_symbols"),
            F.size(q["lines"]).cast("long").alias("n_lines"),
            (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long").alias("n_dup_lines"),
            F.transform(starts, lambda i: F.xxhash64(F.slice(q["words"], i, WINDOW))).alias("windows"),
        ),
    )
    windows = q["windows"]
    by_hash = F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
    )
    step = step.withColumn(out, q.dropFields("windows").withField("by_hash", by_hash))
    ordered = q["by_hash"]
    same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
    repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
    step = step.withColumn(
        out, q.dropFields("by_hash").withField("repeats", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    )
    repeats = q["repeats"]
    # Each repeated window covers the words up to the next one's start, eight at most.
    covered = F.aggregate(
        repeats,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"],
    )
    step = step.withColumn(
        out, q.dropFields("repeats").withField("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    )
    n, repeat = q["n_words"], q["n_repeat_words"]
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    result = F.struct(
        n.alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["n_dup_lines"].alias("n_dup_lines"), repeat.alias("n_repeat_words"),
        ((n < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n)).alias("base_failed"),
        share(q["n_symbols"], n).alias("symbols_per_word"), share(q["word_chars"], n).alias("word_length"),
        share(q["n_dup_lines"], q["n_lines"]).alias("dup_line_share"), share(repeat, n).alias("repeat_share"),
    )
    # Filters on a generator's output stay above it; below, they would repeat the whole measurement.
    return step.withColumn(out, F.explode(F.array(result)))


def limits(
    measured: DataFrame, lang: str = "lang", source: str = "source", quality: str = "quality", min_documents: int = 200
) -> DataFrame:
    """One row per (lang, source) with a struct of limits per measure, from
    quantile sketches that are built once and merged for the wider groups.

    With `min_documents` documents, a group's own quartiles weigh as much as
    those of the wider group; with more they weigh more."""
    sketches = staged(
        measured.where(~F.col(quality)["base_failed"])
        .groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(quality)[m]).alias(m) for m in LIMITED]),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in LIMITED]]

    def quartiles(rows: DataFrame, *keys: str) -> DataFrame:
        def ends(m: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(p)) for p in (0.25, 0.75))
            return F.struct(low.alias("low"), high.alias("high")).alias(m)

        return rows.select(*keys, "n", F.struct(*[ends(m) for m in LIMITED]).alias("quartiles"))

    def blended(side: str, wider: Column) -> Column:
        n, own = F.col(f"{side}.n"), F.col(f"{side}.quartiles")
        weight = n / (n + min_documents)
        mix = lambda m, end: (weight * own[m][end] + (1 - weight) * wider[m][end]).alias(end)
        return F.struct(*[F.struct(mix(m, "low"), mix(m, "high")).alias(m) for m in LIMITED])

    def fence(m: str) -> Column:
        low, high = F.col("quartiles")[m]["low"], F.col("quartiles")[m]["high"]
        both, least = LIMITED[m]
        reach = REACH * F.greatest(high - low, F.lit(least))
        floor = low - reach if both else F.lit(float("-inf"))
        return F.struct(floor.alias("low"), (high + reach).alias("high")).alias(m)

    own = quartiles(sketches, "lang", "source").alias("own")
    by_lang = quartiles(sketches.groupBy("lang").agg(*merged), "lang").alias("by_lang")
    overall = quartiles(sketches.agg(*merged).where("n > 0")).alias("overall")
    return staged(
        own.join(by_lang, F.col("own.lang").eqNullSafe(F.col("by_lang.lang")))
        .join(F.broadcast(overall))  # one row
        .select("own.lang", "own.source", blended("own", blended("by_lang", F.col("overall.quartiles"))).alias("quartiles"))
        .select("lang", "source", F.struct(*[fence(m) for m in LIMITED]).alias("limits")),
        "quality-limits",
    )


def judge(
    measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source", quality: str = "quality",
    out: str = "kept",
) -> DataFrame:
    """Add the verdict: false for a document that failed the base rules or has
    a measure outside its group's limits."""
    fences = broadcast_if_small(
        limits.select(F.struct("lang", "source").alias("__group"), F.col("limits").alias("__limits")), 200_000
    )
    group = F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"))
    inside = F.lit(True)
    for m in LIMITED:
        value, fence = F.col(quality)[m], F.col("__limits")[m]
        inside &= F.coalesce(value.between(fence["low"], fence["high"]), F.lit(True))
    return (
        measured.join(fences, group.eqNullSafe(F.col("__group")), "left")
        .withColumn(out, ~F.col(quality)["base_failed"] & inside)
        .drop("__group", "__limits")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Every document's counts and verdict, without its text: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    the ratios that were judged."""
    measured = staged(measure(docs).select("doc_id", "lang", "source", "quality"), "quality-measures")
    judged = judge(measured, limits(measured))
    first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return judged.select("doc_id", *[f"quality.{c}" for c in first], "kept", *[f"quality.{m}" for m in LIMITED])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only.

    The measures are taken twice, once for the limits and once for the
    verdicts, so that no text has to be written or shuffled."""
    measured = measure(docs, out="__quality")
    return judge(measured, limits(measured, quality="__quality"), quality="__quality", out="__kept").where("__kept").select(docs.columns)
