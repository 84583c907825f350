"""Find credentials in texts, with weak candidates confirmed by their surroundings.

Three kinds of text are secrets by themselves: values assigned to a name like
``password``, access key identifiers, and long hexadecimal runs.  Others are
only hints: a short password, a random-looking string, a login name, a service
address.  Credentials come in several parts, so hints are reported only where
the complementary parts stand in the same scope, a stretch of text around
them.  All parts of a text are laid out by position and joined with those in
their scope by a sliding range, without making pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import read_table, text_or_empty

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i)(password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LOGIN = rf"(?i)\b(?:user(?:name)?|login|client_?id|account){_VALUE}[\w.@-]{{3,}}"
MIXED = r"(?<![\w+/=-])(?=[A-Za-z0-9+/]{32})(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]+"
ENDPOINT = r"""(?i)\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|sftp)://[^\s"'<>]{4,}"""

#: Least value lengths of an assignment: as a secret by itself, and as a hint.
STRONG_VALUE, WEAK_VALUE = 12, 6
#: Kind, pattern and part of a credential.  The first three kinds are secrets by themselves.
KINDS = [
    ("assign", ASSIGN, "secret"),
    ("access", ACCESS, "identifier"),
    ("hex", HEX, "secret"),
    ("short", ASSIGN, "secret"),
    ("mixed", MIXED, "secret"),
    ("login", LOGIN, "identifier"),
    ("endpoint", ENDPOINT, "endpoint"),
]
BASE_KINDS = 3
#: Parts that must stand in the scope of a hint, by the part that it is itself.
COMPLEMENTS = {"secret": ["identifier"], "identifier": ["secret", "endpoint"], "endpoint": ["secret", "identifier"]}
#: Characters before and after the start of a hint that belong to its scope.
SCOPE = 300


def _matches(text: Column, order: int, pattern: str) -> Column:
    """All matches in order: (kind, characters since the last match, characters matched, whether it counts)."""
    def match(gap: Column, hit: Column) -> Column:
        kind, counts = F.lit(order), F.lit(True)
        if pattern == ASSIGN:
            size = F.length(F.regexp_extract(hit, ASSIGN, 2))
            kind = F.when(size >= STRONG_VALUE, F.lit(0)).otherwise(F.lit(3))
            counts = size >= WEAK_VALUE
        return F.struct(
            F.lit(order).alias("scan"), kind.alias("kind"), F.length(gap).alias("gap"), F.length(hit).alias("size"), counts.alias("counts")
        )

    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), match)
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull()))


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), scope: int = SCOPE) -> DataFrame:
    """The secrets of every document: ``row`` (the columns ``keep``) and ``found``.

    ``found`` lists kind, start and end (code points, end exclusive) of each
    secret by start, then in the order of :data:`KINDS`.  Hints that overlap a
    secret found by itself are left out.  A NULL or empty text has an empty
    list; every row of ``docs``, repeated ones too, has its own row.
    """
    texts = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        text_or_empty(docs[text]).alias("txt"),
        F.monotonically_increasing_id().alias("number"),
    )
    scans = [_matches(F.col("txt"), i, pattern) for i, (kind, pattern, _) in enumerate(KINDS) if kind != "short"]
    hits = F.flatten(F.filter(F.array(*scans), lambda found: found.isNotNull()))
    parts = (
        texts.select("number", "row", F.posexplode_outer(hits).alias("pos", "hit"))
        .select("number", "row", "pos", "hit.*")
        .repartition("number")
    )
    so_far = Window.partitionBy("number", "scan").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("counts or counts is null")
    placed = placed.withColumn("start", F.col("end") - F.col("size"))

    by_start = Window.partitionBy("number").orderBy("start", "kind")
    near = Window.partitionBy("number").orderBy("start").rangeBetween(-scope, scope)
    strong = F.col("kind") < BASE_KINDS
    part = {p: F.col("kind").isin([i for i, k in enumerate(KINDS) if k[2] == p]) for p in COMPLEMENTS}
    covered = F.max(F.when(strong, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    beside = {f"has_{p}": F.max(part[p]).over(near) for p in part}
    # From the end of the text backwards: the first secret that starts at or after a hint.
    onwards = Window.partitionBy("number").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    next_strong = F.min(F.when(strong, F.col("start"))).over(onwards)
    seen = placed.withColumns(beside | {"covered": covered, "next_strong": next_strong})
    linked = F.lit(False)
    for own, others in COMPLEMENTS.items():
        together = part[own]
        for other in others:
            together = together & F.col(f"has_{other}")
        linked = linked | together
    inside = (F.coalesce("covered", F.lit(0)) > F.col("start")) | F.col("next_strong").between(F.col("start"), F.col("end") - 1)
    reported = strong | (linked & ~F.coalesce(inside, F.lit(False)))
    names = F.array(*[F.lit(k) for k, _, _ in KINDS])
    spans = F.sort_array(F.collect_list(F.when(reported, F.struct("start", "kind", "end"))))
    return (
        seen.groupBy("number")
        .agg(F.first("row").alias("row"), spans.alias("spans"))
        .select(
            "row",
            F.transform(
                "spans", lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
            ).alias("found"),
        )
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document of ``documents``."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = [k for k, _, _ in KINDS[:BASE_KINDS]]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "row.doc_id",
        *[count(k) for k in base],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
