"""From raw documents to packed training sequences.

``run`` applies ``STAGES`` in order.  Each stage takes the documents that the one
before kept, is written as Parquet in the cluster's shared folder and read again,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.llm import rule_ledger
from viewhouse.llm.packing import pack, token_pieces
from viewhouse.llm.similar_sets import similar_groups
from viewhouse.llm.source_balance import mixture
from viewhouse.llm.tokens import tokenizer_path
from viewhouse.llm.weak_quality import classify
from viewhouse.session import materialize
from viewhouse.sources.tables import table_path


def _plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator uses, and the new name of each column."""
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    plain, names = _plain_names(docs)
    return classify(plain, plain.columns, names["text"]).where("kept").select(*plain.columns).toDF(*docs.columns)


def keep_documents_within_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that fail a rule of the current policy."""
    plain, names = _plain_names(docs)
    entries = rule_ledger.ledger(plain, plain.columns, names["text"])
    return entries.where(rule_ledger.passes("v2")).select(*plain.columns).toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = similar_groups(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for, and each of repeated rows so often."""
    plain, names = _plain_names(docs)
    # rows that differ are told apart even if they share an id; equal ones are taken equally often
    keyed = plain.withColumn("key", F.struct(names["doc_id"], F.xxhash64(names["text"], names["source"])))
    copies = mixture(keyed, "key", names["text"], names["source"]).where("copies > 0").select("key", "copies").distinct()
    repeated = keyed.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*plain.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and place their pieces in sequences of 2048 tokens."""
    pieces = token_pieces(docs, ["doc_id"], tokenizer_path("byte_bpe_50k.json"), 1, 2048)
    return pack(pieces, 2048, at="at")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_documents_within_rules),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the documents under ``root``: a row per piece, with its ids and place."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
