"""The operators applied to the whole tables of a folder.

Every function takes a session and a folder with ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm.decontaminate import benchmark_overlap
from starlayer.llm.language import identify_language
from starlayer.llm.mixing import mix_sources
from starlayer.llm.near_duplicates import near_duplicate_classes
from starlayer.llm.neighbours import nearest_neighbours
from starlayer.llm.quality import score_quality
from starlayer.llm.repeats import remove_repeats
from starlayer.llm.source_divergence import source_divergence
from starlayer.llm.subwords import labelled_sample
from starlayer.llm.token_alignment import align_tokenizers
from starlayer.llm.token_files import read_token_files, write_token_files
from starlayer.llm.warc import capture_index, read_captures, write_archives
from starlayer.operators.materialize import stable

#: The tokenizer of the token files, in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: The second tokenizer whose tokens are aligned with those of the first.
PIECE_MODEL = "piece_bpe_32k.model"
#: Labelled documents of each quality that scores are learnt from.
LABELS_EACH = 1_500


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's part, from 0, for holding out some from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", "quality")
    # Texts are only looked up for the few labels that are learnt from.
    chosen = labelled_sample(labels, "quality", F.col("doc_id"), LABELS_EACH)
    labelled = stable(documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality"))
    scored = score_quality(documents, labelled, F.col("doc_id"), LABELS_EACH)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out."""
    documents = _table(spark, folder, "documents")
    found = identify_language(documents, documents.where(_fold(5) != 0), F.col("doc_id"))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns what stands in them."""
    out = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), out, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID)
    return read_token_files(spark, out)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of every document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    left = remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document is in."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all vectors."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover the same text, for every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, folder, "documents"), f"{tokenizers}/{TOKENIZER}", f"{tokenizers}/{PIECE_MODEL}")


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and their most typical terms."""
    return source_divergence(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and returns what stands in them."""
    out = new_work_dir(spark, "web-archives")
    write_archives(_table(spark, folder, "pages"), out)
    captures = read_captures(capture_index(spark, out), out, payloads=False)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
