"""Quality rules that vote instead of vetoing: the verdict is a posterior probability.

Everything on the rows is built from DataFrame functions.  Words are runs of
characters other than ASCII white space.

Edge cases: a null or empty text has no words and fails the base rule; rows
with equal ids are judged one by one; an empty table gives an empty result;
other columns of the input are kept as they are and cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.weak_labels import VoteModel, fit_votes
from shiftcost.sources.store import materialize

RULES = [
    "vote_symbols", "vote_repeats", "vote_lines", "vote_length", "vote_marks", "vote_capitals", "vote_small_words", "vote_vocabulary"
]
#: Digits, and letters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, kana, Han): they form no small words.
UNSPACED = r"[0-9\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]++"
#: The rules that watch for debris of markup, repetition, shouting, and strings that are no words.
KINDS = [
    ("vote_symbols", "vote_small_words"),
    ("vote_repeats", "vote_lines", "vote_vocabulary"),
    ("vote_marks", "vote_capitals"),
    ("vote_length", "vote_small_words"),
]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Hashes of 3-word windows are sorted with the window's place in their low bits,
# so windows that occur twice become neighbours without comparing all of them.
_WINDOWS = "transform(sequence(0, n_words - 3), i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)))"
_SAME = "(x ^ get(placed, {0})) & ~low = 0 AND get(hashes, int(x & low)) = get(hashes, int(get(placed, {0}) & low))"
_REPEATED = f"""transform(filter(placed, (x, k) ->
    coalesce({_SAME.format("k - 1")}, false) OR coalesce({_SAME.format("k + 1")}, false)), x -> x & low)"""
_COVERED = "aggregate(starts, named_struct('end', 0L, 'n', 0L), (a, s) -> named_struct('end', s + 3, 'n', a.n + s + 3 - greatest(s, a.end)), a -> a.n)"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (the input row), its measures and the rules' votes."""
    spaces = r"[^ \t-\r]"
    t = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    lines = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.array_remove(F.split(t, r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split(t, "\n", -1), lambda line: line.rlike(spaces)).alias("lines"),
        (F.size(F.split(t, r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split(t, "!", -1)) - 1).alias("n_marks"),
        (F.size(F.split(t, "[A-Z]", -1)) - 1).alias("n_capitals"),
        (F.size(F.split(t, r"(?<![^ \t-\r])\p{L}{1,3}+[.,;:]?+(?![^ \t-\r])", -1)) - 1).alias("n_small_words"),
    )
    counted = lines.select(
        "doc",
        "words",
        "n_symbols",
        "n_marks",
        "n_capitals",
        "n_small_words",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    kept = ["doc", "n_symbols", "n_marks", "n_capitals", "n_words", "n_small_words", "n_distinct_words", "word_chars", "n_lines", "n_dup_lines"]
    hashed = counted.select(
        *kept,
        F.expr(f"CASE WHEN n_words >= 3 THEN {_WINDOWS} ELSE array() END").alias("hashes"),
        F.expr("shiftleft(1L, int(ceil(log2(n_words + 1)))) - 1").alias("low"),
    )
    placed = hashed.select(*kept, "hashes", "low", F.expr("sort_array(transform(hashes, (h, i) -> (h & ~low) | i))").alias("placed"))
    starts = placed.select(*kept, F.expr(f"sort_array({_REPEATED})").alias("starts"))
    return starts.select(*kept, F.expr(_COVERED).alias("n_repeat_words")).select(
        "doc", *MEASURES, *(v.cast("tinyint").alias(k) for k, v in _votes(t).items())
    )


def _votes(text: Column) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part), F.col(whole))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    symbols, repeats, lines = share("n_symbols", "n_words"), share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    length, marks, capitals = share("word_chars", "n_words"), share("n_marks", "n_words"), share("n_capitals", "word_chars")
    small = share("n_small_words", "n_words")  # sentences of most languages need them; lists and glued symbols have none
    # Tables of numbers and unspaced scripts abstain; only texts with few small words are searched for them.
    unspaced = 2 * (F.length(text) - F.length(F.regexp_replace(text, UNSPACED, ""))) >= F.col("word_chars")
    vocabulary = F.try_divide(F.col("n_distinct_words"), F.sqrt("n_words"))  # differs little between short and long texts
    return {
        "vote_symbols": vote(symbols > 0.1, symbols < 0.02),
        "vote_repeats": vote(repeats > 0.5, repeats < 0.1),
        "vote_lines": vote(lines > 0.5, lines < 0.1),
        "vote_length": vote((length < 2.5) | (length > 14), length.between(3, 10)),
        "vote_marks": vote(marks > 0.3, marks < 0.1),
        "vote_capitals": vote(capitals > 0.4, capitals < 0.2),
        "vote_small_words": F.when(small < 0.05, F.when(unspaced, 0).otherwise(-1)).otherwise(vote(small > 0.8, small.between(0.1, 0.7))),
        "vote_vocabulary": vote((vocabulary < 3) & (F.col("n_words") >= 25), vocabulary > 5),
    }


def judge(measured: DataFrame, model: VoteModel) -> DataFrame:
    """Adds ``base_failed`` (short, or mostly repeats), ``quality`` (the posterior) and ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "quality": model.posterior()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is "kept", with the columns they came with.

    The measures are written first: a filter on the verdict would otherwise be
    pushed through all the steps that compute it, repeating them many times.
    """
    measured = materialize(measure(docs), "measured_documents")
    return judge(measured, fit_votes(measured, KINDS)).where("kept").select("doc.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base verdict, posterior quality and final verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    measured = materialize(
        measure(docs).withColumn("doc", F.struct("doc.doc_id")), "quality_measures"
    )
    judged = judge(measured, fit_votes(measured, KINDS))
    return judged.select("doc.doc_id", *MEASURES, "base_failed", "kept", "quality", *RULES)
