"""From raw documents to token files for training, in five stages.

Each stage takes what the one before it kept and returns the columns of documents; the
last returns what stands in the token files. ``run`` applies all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import new_work_dir
from starlayer.llm.decontaminate import benchmark_overlap
from starlayer.llm.language import identify_language
from starlayer.llm.mixing import mix_sources
from starlayer.llm.near_duplicates import near_duplicate_classes
from starlayer.llm.queries import END_ID, TOKENIZER
from starlayer.llm.token_files import read_token_files, write_token_files


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` for an operator to work on, and each row whole in ``document``,
    so that whatever the operator adds can't take the place of one of its columns."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose language isn't recognised.

    That holds for a NULL or empty text and one without letters, too. Each row is judged on its
    own text, whether it repeats or has no ``doc_id``. A table in which no row has a language
    gives no model, so nothing is left.
    """
    found = identify_language(_whole_rows(docs, "text"), docs, F.col("doc_id"), carry=["document"])
    return found.where("NOT rejected").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates.

    Of rows with that id, one of each text stays. Rows without ``doc_id`` or text stay.
    """
    classes = near_duplicate_classes(docs)
    kept = docs.join(classes.where("doc_id <> class_id").select("doc_id").distinct(), "doc_id", "left_anti")
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold too much of any benchmark item.

    Empty and NULL texts hold none. Each row is judged on its own text.
    """
    found = benchmark_overlap(_whole_rows(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), carry=["document"])
    return found.where("NOT contaminated").select("document.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents, so that sources reach their target weights.

    Texts without words add nothing to a mix and are left out. Rows with one ``doc_id`` are
    repeated alike.
    """
    mixed = mix_sources(docs).groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    copies = mixed.where("size > 0").select(F.col("doc_id").alias("id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    taken = _whole_rows(docs, "doc_id").join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns where each document stands in them.

    Every row has an entry; a NULL or empty text holds only the end id.
    """
    folder = new_work_dir(spark, "corpus-tokens")
    write_token_files(docs, folder, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID)
    return read_token_files(spark, folder)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmarks", drop_benchmark_copies),
    ("mixing", mix_to_targets),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each one keeps."""
    store = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
