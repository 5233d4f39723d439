"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jobs import read_table, tokenizer_json
from tessera.llm.mixing import mix_sources
from tessera.llm.ngram_join import ngram_join
from tessera.llm.packing import pack
from tessera.llm.personal_data import learn_tagger, redact
from tessera.llm.quality import keep_good
from tessera.llm.storage import saved


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with similar shingle sets, the one with the smallest id.

    A document is known by its id and its text, as ids may repeat or be null.
    One with an id goes before those without, and a repeated row stays once.
    Texts without shingles are like no other and all stay.
    """
    named = ngram_join(docs).withColumn("unnamed", F.col("doc_id").isNull())
    row = F.struct("unnamed", "doc_id", "text_key")
    alone = F.when(F.col("group").isNull(), row)
    first = (named.groupBy("group", alone.alias("alone")).agg(F.min(row).alias("first"))
                  .select(F.col("first.unnamed").alias("unnamed"),
                          F.coalesce("first.doc_id", F.lit(0)).alias("id"),
                          F.col("first.text_key").alias("text_key")))
    keys = {"unnamed": F.col("doc_id").isNull(),
            "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "text_key": F.xxhash64("text")}
    return (docs.withColumns(keys).join(first, list(keys), "left_semi")
                .dropDuplicates(list(keys)).select(*docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by its kind."""
    return redact(docs, learn_tagger(docs)).withColumn("n_chars", F.length("text").cast("long"))


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice."""
    return mix_sources(docs).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the sequences."""
    return pack(docs, tokenizer_json())


STAGES = [
    ("quality_classifier", good_quality),
    ("ngram_jaccard_join", one_of_each_group),
    ("personal_data", without_personal_data),
    ("source_mixing", balanced_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
