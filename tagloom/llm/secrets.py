"""Credentials in documents, with built-in column functions only.

Three kinds are plain by their form: assignments to a name such as ``password``,
access key ids, and long runs of hexadecimal digits.  Others are weak on their
own: a long mixed string may be a secret key or noise, and an address may be an
endpoint or a link.  Weak ones are reported where complementary parts of one
credential stand close together in the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .rows import id_and_text, staged

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Weak parts: a run of 40 or more characters as secret keys have, and a URL.
KEY = r"[A-Za-z0-9+/]{40,}"
ENDPOINT = r"https?://[A-Za-z0-9.-]+[A-Za-z0-9](?::[0-9]+)?"
#: Characters within which parts belong to one credential.
SCOPE = 400

KINDS = ("assign", "access", "hex", "key", "endpoint")


#: Which kinds complete each weak kind.
COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign")}
SPANS = "array<struct<start:int,kind:int,end:int>>"


def match_spans(text: Column, kind: str, pattern: str, value: int = 0, least: int = 1) -> Column:
    """Start, kind number and end in code points of every leftmost, non-overlapping
    match whose group ``value`` has ``least`` characters.  The texts between
    matches and the matches alternate, so their lengths add up to the positions."""
    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)

    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), lengths(0).alias("hit"),
                         lengths(value).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(a: Column, p: Column) -> Column:
        begin = a["at"] + p["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + p["hit"]).alias("end"))
        return F.struct((begin + F.coalesce(p["hit"], F.lit(0))).alias("at"),
                        F.when(p["value"] >= least, F.concat(a["spans"], F.array(span))).otherwise(a["spans"])
                        .alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda a: a["spans"])).otherwise(
        F.array().cast(SPANS))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Per document a key (its id and a hash of its text), the ``plain`` spans and the ``weak`` ones
    that no plain span overlaps."""
    text = F.col("text")
    rows = id_and_text(docs).select(
        "doc_id", document_key().alias("key"),
        F.concat(match_spans(text, "assign", ASSIGN, value=2, least=6), match_spans(text, "access", ACCESS),
                 match_spans(text, "hex", HEX)).alias("plain"),
        F.concat(match_spans(text, "key", KEY), match_spans(text, "endpoint", ENDPOINT)).alias("weak"))
    free = F.filter("weak", lambda w: ~F.exists("plain", lambda p: (p["start"] < w["end"]) & (w["start"] < p["end"])))
    return rows.select("doc_id", "key", F.array_sort("plain").alias("plain"), free.alias("weak"))


def document_key() -> Column:
    """Rows that share id and text are one document."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(F.coalesce(F.col("text"), F.lit("")))))


def cell(position: Column, scope: int) -> Column:
    return F.floor(position / scope)


def link_parts(candidates: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans with a complementary plain span at most ``scope``
    characters away in the same document, as ``key`` and ``linked``.

    An interval join by cells of ``scope`` characters: a plain span goes to the
    cells it touches, where only the outermost positions are kept, and a weak
    one looks into its own cells and their neighbours.  So there is no pair of
    parts for each combination, however many a document has.
    """
    both = candidates.filter((F.size("weak") > 0) & (F.size("plain") > 0))
    wanted = F.create_map(*[x for i, kind in enumerate(KINDS) for x in (
        F.lit(i), F.array(*[F.lit(KINDS.index(w)) for w, needs in COMPLEMENTS.items() if kind in needs]).cast("array<int>"))])
    plain = (both.select("key", F.explode("plain").alias("p"))
             .select("key", "p", F.explode(wanted[F.col("p.kind")]).alias("kind"))
             .select("key", "kind", "p", F.explode(F.sequence(cell(F.col("p.start"), scope), cell(F.col("p.end"), scope))).alias("cell"))
             .groupBy("key", "kind", "cell").agg(F.min(F.greatest("p.start", F.col("cell") * scope)).alias("first"),
                                                 F.max(F.least("p.end", (F.col("cell") + 1) * scope)).alias("last")))
    weak = (both.select("key", F.explode("weak").alias("w"))
            .select("key", "w", F.col("w.kind").alias("kind"),
                    F.explode(F.sequence(cell(F.col("w.start"), scope) - 1, cell(F.col("w.end"), scope) + 1)).alias("cell")))
    near = (F.col("last") >= F.col("w.start") - scope) & (F.col("first") <= F.col("w.end") + scope)
    return (weak.join(plain, ["key", "kind", "cell"]).filter(near)
            .groupBy("key").agg(F.collect_set("w").alias("linked")))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document ``plain`` spans and ``spans`` (these and the linked weak
    ones), each sorted by start and kind.  A null text has none."""
    candidates = staged(candidate_spans(docs), "secrets")
    return candidates.join(link_parts(candidates, scope), "key", "left").select(
        "doc_id", "key", "plain",
        F.array_sort(F.concat("plain", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts of each plain kind, a digest of the plain spans and all spans as text."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        found = F.filter("plain", lambda s: s["kind"] == KINDS.index(kind))
        return F.size(found).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(written("plain"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def mask_secrets(docs: DataFrame, scope: int = SCOPE, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mask``; all rows and columns stay,
    and ``n_chars``, where there is one, follows the new text."""
    spans = find_secrets(docs, scope).filter(F.size("spans") > 0).select(
        F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(a: Column, s: Column) -> Column:
        before = F.substr(text, a["at"] + 1, s["start"] - a["at"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= a["at"], F.concat(a["out"], before, F.lit(mask))).otherwise(a["out"])
                        .alias("out"))

    masked = F.aggregate("_spans", start, cut, lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))
    out = (docs.withColumn("_key", document_key()).join(spans, "_key", "left")
           .withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(masked)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
