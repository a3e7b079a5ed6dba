"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables. All but the last return the columns of
``documents``; ``run`` writes each result as Parquet and reads it for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.byte_pairs import RANK_FILE, decode, encode, read_ranks
from lakehold.llm.common import read_table, saved
from lakehold.llm.decontamination import contaminated
from lakehold.llm.near_duplicates import near_duplicates
from lakehold.llm.quality import score_quality
from lakehold.llm.secrets import redact

#: A document is rejected when its quality score is below this: bad is then likelier than good.
REJECTED_BELOW = 0.5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; documents without an id always stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = score_quality(docs, read_table(spark, folder, "labels"), F.lit(True))
    return _without(docs, scores.where(F.col("score") < REJECTED_BELOW))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return _without(docs, near_duplicates(docs, shingle_words=5, threshold=0.8).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items, edited ones included."""
    return _without(docs, contaminated(docs, read_table(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
