"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two places that depend only on
its key.  One regular expression per row, whose counted quantifiers hold these
places, captures the three parts in one match, and the replacement puts them
in their new order behind markers.  Texts that hold a marker stay as they are,
so the order can always be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import read_table, text_or_empty

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One code point, line breaks included.
UNIT = r"(?s)."
#: The two arrangements: order of the captured parts, pattern that finds them again, order that restores the text.
ARRANGEMENTS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1"),
}


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on seed and key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(key.cast("string"))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) with the rearranged text.

    ``n`` is the length in code points; ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``; ``prefix_chars`` and
    ``middle_chars`` are the lengths of these parts, NULL where plain;
    ``output`` is the result.  ``plain_percent`` of the texts stay plain, and so
    do empty ones and those that hold a marker; ``spm_percent`` of the others
    become ``spm``.  A NULL text counts as empty and a NULL key as ''.  Rows
    with equal keys are cut at equal draws.
    """
    first, second, plain, order = _draws(docs[key], seed)
    texts = docs.select(
        F.struct("*").alias("row"),
        text_or_empty(docs[text]).alias("txt"),
        *[d.alias(name) for d, name in zip((first, second, plain, order), ("h1", "h2", "h3", "h4"))],
    )
    counted = texts.withColumn("n", F.regexp_count("txt", F.lit(UNIT)).cast("long"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("txt", F.lit(marker))
    stays = (F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - plain_percent)
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    formed = counted.select(
        "row",
        "txt",
        "n",
        F.when(stays, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
        F.least(*cuts).alias("cut"),
        F.greatest(*cuts).alias("end"),
    )
    middle = F.col("end") - F.col("cut")
    # Possessive quantifiers: the counts leave nothing to try again.
    pattern = F.concat(F.lit(r"(?s)\A(.{"), "cut", F.lit("}+)(.{"), middle, F.lit("}+)(.*+)"))
    replacement = F.when(F.col("form") == "spm", ARRANGEMENTS["spm"][0]).otherwise(ARRANGEMENTS["psm"][0])
    moved = F.col("form") != "plain"
    return formed.select(
        "row",
        "n",
        "form",
        F.when(moved, F.col("cut")).alias("prefix_chars"),
        F.when(moved, middle).alias("middle_chars"),
        F.when(moved, F.regexp_replace("txt", pattern, replacement)).otherwise(F.col("txt")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    restored = output
    for name, (_, pattern, order) in ARRANGEMENTS.items():
        restored = F.when(form == name, F.regexp_replace(output, pattern, order)).otherwise(restored)
    return restored


def middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every rearranged text of ``documents``, and of the text restored from it."""
    moved = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return moved.select(
        "row.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
