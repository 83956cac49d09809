"""Token totals that are kept up to date by changes instead of being counted anew.

Each batch of changes is summed to one signed row for each source, language and tokenizer
version, and stored. Totals are the sums of those rows, so a batch costs what it changes
and not what the corpus holds. A batch is one file, which appears whole or not at all. If
it is applied twice, as after a lost answer, only its first copy counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.batches import map_rows
from starlayer.llm.encoder import shared_encoder

GROUP = ["source", "lang", "tokenizer_version"]
_STORED = "source string, lang string, tokenizer_version string, documents long, tokens long, batch string, attempt string"


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; a NULL or empty text has none."""

    def count(ids, texts):
        encoder = shared_encoder(tokenizer_path)
        for doc_id, text in zip(ids, texts, strict=True):
            yield doc_id, len(encoder.encode(text))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(documents.select("doc_id", "text"), count, f"doc_id {kind}, n_tokens long")


def apply_changes(changes: DataFrame, folder: str, batch: str) -> None:
    """Store the sums of a batch of changes under its name.

    ``changes`` has ``source``, ``lang``, ``tokenizer_version``, ``n_tokens``, and
    ``change``: ``insert`` adds a document with its tokens, ``delete`` takes it away, and
    ``revise`` replaces its earlier count, ``old_tokens``. A document that moves to another
    group is deleted from one and inserted into the other. NULL counts are 0, NULL group
    values form groups of their own, and other kinds of change have no effect.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    count = F.coalesce("n_tokens", F.lit(0))
    tokens = F.when(F.col("change") == "revise", count - F.coalesce("old_tokens", F.lit(0))).otherwise(sign * count)
    sums = changes.groupBy(*GROUP).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))
    named = sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
    named.repartition(1).write.mode("append").parquet(folder)


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` and ``tokens`` of every source, language and tokenizer version that
    has any, from all applied batches.
    """
    stored = spark.read.schema(_STORED).parquet(folder)
    counted = stored.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = stored.join(counted, ["batch", "attempt"]).groupBy(*GROUP)
    return totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 OR tokens <> 0"
    )
