"""Mix the sources of a corpus to target weights, measured in words.

Every document gets a hash-random key.  A source's documents stand in key
order, split into key ranges of about equal size.  Prefix sums over the ranges
find the one in which the source's budget runs out, and a running sum inside
that range finds the document, so no task ever sorts a whole source.  The mix
takes the source up to its exact budget: whole passes where the budget exceeds
it, then one last pass that ends inside that document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import WORD, read_table, text_or_empty
from blotter.workspace import ensure_checkpoint_dir

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its own size.
MAX_EPOCHS = 3
#: Documents in one key range, on average over the corpus.
RANGE_ROWS = 200_000
#: Sources whose plan (some 60 bytes each) is copied to every task.
FEW_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    All targets add up to the size of the corpus.  A source's share follows
    its weight, but never exceeds ``max_epochs`` times its size; what is cut
    off there goes to the others by weight.  With the sources ordered by the
    level (words per unit of weight) at which each is exhausted, that level is
    found by prefix sums over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    repeating = F.array(*[F.lit(w) for w in weights])[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", repeating.cast("double"))
        .withColumn("most", F.col("source_size") * float(max_epochs))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    poorer = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(poorer), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(poorer), F.lit(0.0))
    levelled = sources.withColumn("level", left / weight_left)
    reached = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    level = F.min(reached).over(everything)["level"]
    return levelled.select(
        "source", "source_size", F.least("most", F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target")
    )


def document_key(doc_id: Column, seed: int = 0) -> Column:
    """The hash-random place of a document in its source."""
    return F.xxhash64(F.lit(seed), doc_id)


def plan_mixture(
    sizes: DataFrame,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Where the mix cuts each source; one row per source.

    ``sizes`` has source, key and size (words) of every document.  Returns
    source, source_size, target, ``passes`` (whole passes over the source) and
    the cut of the last pass: documents with a key below ``cut_key`` are taken
    once more, and those with that key give ``cut_words`` of their
    ``cut_size`` words.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    keyed = sizes.select("source", "key", F.coalesce("size", F.lit(0)).cast("long").alias("size")).checkpoint()
    ranges = max(1, keyed.count() // range_rows)
    keyed = keyed.withColumn("range", F.shiftright(F.shiftright("key", 32) * ranges, 32))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        keyed.groupBy("source", "range")
        .agg(F.sum("size").alias("part_size"))
        .withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    )
    words = F.round("target").cast("long")
    targets = (
        source_targets(keyed, weights, max_epochs)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("rest", words - F.col("passes") * F.col("source_size"))
        .withColumnRenamed("source", "name")
        .checkpoint()
    )
    same_source = F.col("source").eqNullSafe(F.col("name"))
    # Only the range in which the budget runs out is put in order.
    last = parts.join(targets, same_source & F.col("rest").between(F.col("before"), F.col("before") + F.col("part_size") - 1))
    last = last.select("name", F.col("range").alias("last"), (F.col("rest") - F.col("before")).alias("left"))
    up_to = Window.partitionBy("name").orderBy("key")
    cut = (
        keyed.join(last, same_source & (F.col("range") == F.col("last")))
        .groupBy("name", "key", "left")
        .agg(F.sum("size").alias("cut_size"))
        .withColumn("cut_words", F.col("left") - F.sum("cut_size").over(up_to) + F.col("cut_size"))
        .where("cut_words >= 0 and cut_words < cut_size")
        .select(F.col("name").alias("cut_name"), F.col("key").alias("cut_key"), "cut_words", "cut_size")
    )
    return targets.join(cut, F.col("name").eqNullSafe(F.col("cut_name")), "left").select(
        F.col("name").alias("source"), "source_size", "target", "passes", "cut_key", "cut_words", "cut_size"
    )


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``docs`` (with source and key) to the plan of their source, copied to every task if it has few sources."""
    plan = plan.withColumnRenamed("source", "name").checkpoint()
    if plan.count() <= FEW_SOURCES:
        plan = F.broadcast(plan)
    return docs.join(plan, F.col("source").eqNullSafe(F.col("name")))


def words_at_cut(size: Column) -> Column:
    """Words that the last pass takes of a document at the cut; documents with one key share them by size."""
    return F.floor(size * F.col("cut_words") / F.col("cut_size")).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """A text up to its ``n``-th word, white space as it was."""
    words = F.regexp_extract_all(text_or_empty(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` has doc_id, source and size (words).  Returns these with
    source_size, target and ``taken``: a document is taken ``taken // size``
    times in full, and once more up to its ``taken % size``-th word.  NULL is
    a source of its own, ordered last; a NULL size counts as 0.  Rows that
    repeat a doc_id are separate documents that share one place in the order.
    The same rows and seed give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), document_key(F.col("doc_id"), seed).alias("key")
    ).checkpoint()
    again = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), words_at_cut(F.col("size")))
    taken = F.col("passes") * F.col("size") + F.coalesce(again, F.lit(0))
    return _with_plan(keyed, plan_mixture(keyed, weights, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` as often as the mix takes them.

    ``docs`` has doc_id, source and text, and any other columns.  The last
    document taken of a source ends at the word where the budget runs out; its
    n_chars, if there is such a column, is set anew.  See :func:`mix_sources`
    for NULLs and repeated rows.
    """
    sizes = docs.select("source", document_key(docs["doc_id"], seed).alias("key"), word_count(docs["text"]).alias("size"))
    rows = docs.select(F.struct("*").alias("row"), "source", document_key(docs["doc_id"], seed).alias("key"))
    at_cut = F.col("key") == F.col("cut_key")
    text = F.col("row.text")
    planned = _with_plan(rows, plan_mixture(sizes, weights, max_epochs)).withColumn(
        "part", F.when(at_cut, first_words(text, words_at_cut(word_count(text))))
    )
    again = F.coalesce((F.col("key") < F.col("cut_key")) | (F.length("part") > 0), F.lit(False))
    copies = F.col("passes") + again.cast("long")
    repeated = planned.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    cut_here = (F.col("copy") > F.col("passes")) & F.col("part").isNotNull()
    changed = {"text": F.col("part"), "n_chars": F.length("part").cast("long")}
    return repeated.select(
        *[
            (F.when(cut_here, changed[c]).otherwise(F.col("row")[c]) if c in changed else F.col("row")[c]).alias(c)
            for c in docs.columns
        ]
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the default mix takes of every document of ``documents``."""
    docs = read_table(spark, folder, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes).drop("source")
