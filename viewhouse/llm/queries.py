"""Jobs over the text tables of a folder: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.llm import rule_ledger
from viewhouse.llm.grammar_files import read_documents, write_shards
from viewhouse.llm.language_profiles import identify, learn_profiles
from viewhouse.llm.merkle_manifest import folded, leaf_digest, merkle_manifest, proof_digest
from viewhouse.llm.packing import pack, token_pieces
from viewhouse.llm.page_templates import extract_main_text
from viewhouse.llm.repeated_passages import remove_repeated_passages
from viewhouse.llm.similar_sets import similar_groups
from viewhouse.llm.source_balance import mixture
from viewhouse.llm.term_tree import ranked_documents
from viewhouse.llm.tokens import tokenizer_path
from viewhouse.llm.unigram_counts import token_counts
from viewhouse.llm.vector_links import vector_groups
from viewhouse.llm.weak_quality import classify
from viewhouse.session import scratch_path
from viewhouse.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece, with its place."""
    docs = _table(spark, root, "documents")
    pieces = token_pieces(docs, ["doc_id"], tokenizer_path("byte_bpe_50k.json"), 1, 2048)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "at"), 2048, at="at")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document with the weakly supervised classifier."""
    return classify(_table(spark, root, "documents"), ["doc_id"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the words and unigram tokens of every document."""
    return token_counts(_table(spark, root, "documents"), ["doc_id"], tokenizer_path("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 85 per cent alike."""
    return similar_groups(_table(spark, root, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the documents.

    The quarter whose ``crc32(doc_id) mod 4`` is 2 is held out to measure accuracy.
    """
    docs = _table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs, profiles, ["doc_id", "held_out"])


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with weights 3, 1, 2 over the sources takes of every document."""
    mixed = mixture(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document against the quality rules and apply the current policy."""
    entries = rule_ledger.ledger(_table(spark, root, "documents"), ["doc_id"])
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rule_ledger.passes("base")).alias("base_failed"), rule_ledger.passes("v2").alias("kept"), "failures")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link and group the embeddings whose cosine is at least 0.95."""
    return vector_groups(_table(spark, root, "embeddings"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to grammar-compressed shards and read them back."""
    path = scratch_path(spark, "token-shards")
    write_shards(_table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), 2)
    documents = read_documents(spark.read.parquet(path))
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def manifested_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put every document under one Merkle root and check what its proof says of tampered rows.

    The rows where 7 divides ``crc32(doc_id)`` are tampered with: their proofs must fail.
    """
    docs = _table(spark, root, "documents")
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = [F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars")) if i == 3 else value
               for i, value in enumerate(values)]
    leaves = docs.select("doc_id", "lang", leaf_digest(*values).alias("leaf"), leaf_digest(*changed).alias("current"))
    found = merkle_manifest(leaves, "lang", ["doc_id"]).withColumn("folded_root", folded(F.col("current"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove all text that lies in strings of 200 bytes which occur more than once."""
    found = remove_repeated_passages(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_of_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Find the ten documents that match every benchmark item best."""
    return ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
