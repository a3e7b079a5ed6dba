"""Secrets in text, told from copied examples by who owns them.

Candidates are found with regular expressions inside Spark. A credential from a
manual is copied into the texts of many owners, or over and over by one; a live
one stays in a few places of its own. So the hashes of all candidate values are counted over the whole corpus by
distinct repositories and owners. Values are never stored, only their hashes.
Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.llm.common import read_table, saved

#: Kind, pattern and the group that holds the value, in the order in which kinds are listed.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1),
    ("access", r"AKIA[A-Z0-9]{14,}", 0),
    ("hex", r"[0-9a-f]{16,}", 0),
    # Any long word that mixes letters and digits; reported only where it looks live.
    ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0),
]
ASSIGNED_LENGTH = 12
#: A value found with at least so many owners, or in so many repositories of whatever owner, is a copied example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20
ORDER = {kind: i for i, (kind, _, _) in enumerate(KINDS)}


def _candidates(text: Column) -> Column:
    """Array of (kind, place, gap, length, value_length, value): matches and the text between them."""
    arrays = []
    for kind, pattern, group in KINDS:
        regex = F.lit(pattern)
        whole, values = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group))
        gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
        found = F.transform(F.arrays_zip(whole.alias("w"), values.alias("v"), gaps.alias("g")), lambda x, i: F.struct(
            F.lit(ORDER[kind]).alias("kind"), i.alias("place"), x["g"].alias("gap"), F.length(x["w"]).alias("length"),
            F.length(x["v"]).alias("value_length"), F.sha2(x["v"], 256).alias("value")))
        arrays.append(F.when(text.rlike(pattern), F.filter(found, lambda x: x["length"].isNotNull())))
    return F.flatten(F.array_compact(F.array(*arrays)))


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """One row per secret: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``owners``, ``repositories``, ``live``.

    Positions count characters, ``end`` is exclusive. ``live`` is false for a
    value that EXAMPLE_OWNERS owners or EXAMPLE_REPOSITORIES repositories share. Spans of the kind ``opaque`` are
    reported only if live and clear of the other kinds. Null and empty texts
    hold no secret; a null owner counts as one owner. Repeated rows, which agree
    in id and text, give their spans once.
    """
    found = saved(documents.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.explode(_candidates(F.col(text_col))).alias("c")).select("doc_id", "text_hash", "repository", "owner", "c.*"))
    usage = found.groupBy("value").agg(F.count_distinct("owner").alias("owners"),
                                       F.count_distinct("repository").alias("repositories"))
    text = ["doc_id", "text_hash"]
    along = Window.partitionBy(*text, "kind").orderBy("place")
    placed = (found.dropDuplicates([*text, "kind", "place"])
              .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(along))
              .withColumn("start", F.col("end") - F.col("length"))
              .where((F.col("kind") != ORDER["assign"]) | (F.col("value_length") >= ASSIGNED_LENGTH)))
    known = F.col("kind") != ORDER["opaque"]
    by_start = Window.partitionBy(*text).orderBy("start", "kind")
    ahead = F.min(F.when(known, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    behind = F.max(F.when(known, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    clear = ((F.coalesce(ahead, F.col("end")) >= F.col("end")) & (F.coalesce(behind, F.col("start")) <= F.col("start")))
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)
    return (placed.withColumn("clear", clear).join(usage, "value").where(known | (F.col("clear") & live))
            .select(*text, "kind", "start", "end", "owners", "repositories", live.alias("live")))


def spans_by_document(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans``, sorted by start, for documents with secrets."""
    spans = secret_spans(documents, id_col, text_col, **columns)
    return spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans"))


def redact(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """``documents`` with each secret replaced by ``[secret]``, or ``[example secret]`` if it is widely copied.

    All rows and columns stay; of overlapping secrets, the first names the replacement.
    """
    spans = spans_by_document(documents, id_col, text_col, **columns).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    text = F.col(text_col)

    def step(done: Column, span: Column) -> Column:
        new = F.concat(done["text"], F.substring(text, done["at"] + 1, (span["start"] - done["at"]).cast("int")),
                       F.when(span["live"], "[secret]").otherwise("[example secret]"))
        return F.struct(F.greatest(done["at"], span["end"].cast("int")).alias("at"),
                        F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = documents.join(spans, F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and how many are live or copied examples."""
    documents = read_table(spark, folder, "documents")
    every = documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
    spans = spans_by_document(documents).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "spans")
    found = every.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left").withColumn(
        "spans", F.coalesce("spans", F.array()))
    names = F.array(*(F.lit(kind) for kind, _, _ in KINDS))
    base = F.filter("spans", lambda x: x["kind"] < ORDER["opaque"])
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda x: x["kind"] == ORDER[kind]).alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))))
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"), count(lambda x: ~x["live"]).alias("n_examples"))
