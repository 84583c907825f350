"""Reject documents by thresholds on simple text measures.

The measures are built-in column expressions over one scan, and a table of
thresholds is compiled into the projection that gives the verdict, so no user
function runs and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import WORD, read_table, text_or_empty

#: Words of a window that counts as repeated text.
WINDOW = 8
#: Frequent function words of English, German, Spanish, French, Portuguese, Italian and Dutch.
STOP_WORDS = (
    "the of and to in is that it for on with as are by "
    "der die das und in zu den ist nicht von mit ein eine auf für "
    "de la que el en y los se del las un por con una para no "
    "le les et des du est une qui dans au sur pour par il ne "
    "o a os as e do da um uma não com em ao mais "
    "di che il non per sono si del della i gli "
    "het een van en dat niet te op zijn"
).split()
#: As they stand in sentences, headings and at their start.
_SPELLINGS = sorted({spell(word) for word in STOP_WORDS for spell in (str.lower, str.capitalize, str.upper)})
#: UTF-8 bytes beyond one per character and letter.  From the first value on, a text has more
#: accents or other letters than the languages above; from the second, no spaces between words.
OTHER_LETTERS, UNSPACED = 0.04, 1.5
#: Measure, least and greatest allowed value; None leaves that side open.
THRESHOLDS = [
    ("mean_word_chars", 2.0, 16.0),
    ("symbols_per_word", None, 0.3),
    ("shouted_share", None, 0.3),
    ("stop_word_share", 0.03, None),
    ("same_word_share", None, 0.2),
    ("duplicate_line_share", None, 0.5),
]


def _repeated_positions(windows: Column) -> Column:
    """Start positions of windows that occur at least twice, in order."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    n = F.size(windows)
    pairs = F.zip_with(
        F.slice(placed, F.lit(1), n - 1),
        F.slice(placed, F.lit(2), n - 1),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _covered(positions: Column, width: int) -> Column:
    """How many words the windows at these positions cover together."""
    n = F.size(positions)
    steps = F.zip_with(
        F.slice(positions, F.lit(2), n - 1), F.slice(positions, F.lit(1), n - 1), lambda b, a: F.least(b - a, F.lit(width))
    )
    return F.aggregate(steps, F.lit(width), lambda total, step: total + step)


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and one column for each text measure.

    Counts are long: n_words, word_chars (code points in words), n_symbols
    (``#*$%&|<>``), n_dup_lines (lines that equal an earlier one), n_repeat_words
    (words in windows of eight words that occur more than once).  Shares are
    double and 0 for a text without words.  NULL counts as an empty text.
    stop_word_share is NULL for texts in the letters of languages without a
    word list, mean_word_chars for those in scripts without spaces.
    """
    texts = docs.select(F.struct("*").alias("row"), text_or_empty(docs[text]).alias("txt"))
    words = texts.withColumns(
        {
            "words": F.regexp_extract_all("txt", F.lit(WORD), F.lit(0)),
            "lines": F.filter(F.split("txt", "\n", -1), lambda line: line.rlike(WORD)),
        }
    )
    last_window = F.size("words") - (WINDOW - 1)
    windows = words.withColumn(
        "windows",
        F.when(last_window > 1, F.transform(F.sequence(F.lit(1), last_window), lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW))))),
    )
    repeated = windows.withColumn(
        "repeated",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_positions(F.col("windows"))),
    )
    n_words = F.size("words")

    def share(count: Column) -> Column:
        return F.when(n_words > 0, count / n_words).otherwise(0.0)

    more_bytes = F.octet_length("txt") - F.length("txt")

    counted = repeated.select(
        "row",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("txt", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.size("repeated") > 0, _covered(F.col("repeated"), WINDOW)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        more_bytes.alias("more_bytes"),
        share(F.regexp_count("txt", F.lit("!!"))).alias("shouted_share"),
        share(F.size(F.filter("words", lambda w: w.isin(_SPELLINGS)))).alias("stop_word_share"),
        share(
            F.size(
                F.filter(
                    F.zip_with("words", F.slice("words", F.lit(2), F.greatest(n_words - 1, F.lit(0))), lambda a, b: a == b),
                    lambda same: same,
                )
            )
        ).alias("same_word_share"),
    )
    return counted.withColumns(
        {
            "stop_word_share": F.when(F.col("more_bytes") <= OTHER_LETTERS * F.col("word_chars"), F.col("stop_word_share")),
            "mean_word_chars": F.when(F.col("n_words") == 0, 0.0).when(
                F.col("more_bytes") < UNSPACED * F.col("word_chars"), F.col("word_chars") / F.col("n_words")
            ),
            "symbols_per_word": F.when(F.col("n_words") > 0, F.col("n_symbols") / F.col("n_words")).otherwise(0.0),
            "duplicate_line_share": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")).otherwise(0.0),
        }
    )


def within(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """One condition that holds when every measure keeps to its bounds; NULL, a measure that does not apply, does."""
    bounds = [F.col(m) >= low for m, low, _ in thresholds if low is not None]
    bounds += [F.col(m) <= high for m, _, high in thresholds if high is not None]
    return reduce(lambda a, b: a & F.coalesce(b, F.lit(True)), bounds, F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", thresholds: list = THRESHOLDS) -> DataFrame:
    """The measures of :func:`measure_quality` with ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words repeated.
    ``kept``: not failed there, and within all ``thresholds``.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Always true, but bound to its place in the plan: a filter on kept would else
    # move below the word lists and split each text anew for each of its words.
    in_place = F.monotonically_increasing_id() >= 0
    return measure_quality(docs, text).withColumn("base_failed", failed).withColumn("kept", in_place & ~failed & within(thresholds))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of ``documents``."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
