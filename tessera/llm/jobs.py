"""Corpus jobs: each applies one operator to the whole of its table.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import decode_texts, encode_texts
from tessera.llm.lexical_search import lexical_search
from tessera.llm.licenses import scan_licenses
from tessera.llm.mixing import mix_sources
from tessera.llm.near_vectors import near_vectors
from tessera.llm.ngram_join import ngram_join
from tessera.llm.packing import pack
from tessera.llm.personal_data import KINDS, find_personal_data, learn_tagger
from tessera.llm.quality import quality_scores
from tessera.llm.repeats import remove_repeats
from tessera.llm.top_k import top_k
from tessera.llm.url_filter import filter_urls, page_links
from tessera.sources.tables import table_path

# Which hosts and sections of sites may be used: (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Size and digest of each document without passages that occur earlier."""
    return (remove_repeats(read_table(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def _names(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and template passages per document, with labels.

    ``score`` is the largest covered part of a template; a phrase alone gives
    one half.
    """
    found = scan_licenses(read_table(spark, root, "documents"))
    places, spans = F.col("places"), F.col("spans")
    cover = F.coalesce(F.array_max(spans["cover"]), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places["start"]).alias("first_word"),
        F.array_max(places["start"]).alias("last_word"),
        _names(places["label"]).alias("base_labels"),
        _names(F.concat(places["label"], spans["label"])).alias("labels"),
        F.least(F.lit(1.0), F.greatest(cover, F.when(F.size(places) > 0, 0.5).otherwise(0.0)))
         .alias("score"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return (ngram_join(read_table(spark, root, "documents"))
            .select("doc_id", "n_shingles", "component_id"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Whole documents by source, small sources repeated up to twice."""
    return mix_sources(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers."""
    documents = read_table(spark, root, "documents")
    found = find_personal_data(documents, learn_tagger(documents))
    base = F.filter("spans", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind)))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by address, following redirects and canonical links."""
    pages = read_table(spark, root, "pages")
    return filter_urls(pages, URL_RULES, page_links(pages))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return near_vectors(read_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from labelled good ones."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens, with digests of the ids."""
    return (pack(read_table(spark, root, "documents"), tokenizer_json())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    tokenizer = tokenizer_json(name="byte_bpe_50k.json")
    coded = decode_texts(encode_texts(read_table(spark, root, "documents"), tokenizer), tokenizer)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with the words of each benchmark item."""
    return lexical_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
