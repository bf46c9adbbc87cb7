"""Each corpus operator over a whole table, as a query of (session, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A public vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    from balanza.llm.quality import score_quality

    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those with a known one."""
    from balanza.llm.language import identify_languages

    return identify_languages(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair token count of every document and whether it is over 1024."""
    from balanza.llm.token_count import count_tokens

    return count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), limit=1024)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    from balanza.llm.packing import pack

    return pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), capacity=4096).drop("ids")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages that earlier documents hold."""
    from balanza.llm.passages import remove_repeated_passages

    return remove_repeated_passages(table(spark, folder, "documents"), window=50).drop("kept_text")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    from balanza.llm.suffixes import remove_repeated_strings

    return remove_repeated_strings(table(spark, folder, "documents"), window=50).drop("kept")


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in 10-word passages of the benchmark, and the items they are from."""
    from balanza.llm.contamination import find_contamination

    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10).drop("items")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that earlier documents hold, give or take a character."""
    from balanza.llm.lines import remove_repeated_lines

    return remove_repeated_lines(table(spark, folder, "documents"))


def documents_with_similar_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of documents that share nine tenths of their 3-word shingles."""
    from balanza.llm.similar import similar_documents

    return similar_documents(table(spark, folder, "documents"), n=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    from balanza.llm.neighbours import nearest

    return nearest(table(spark, folder, "embeddings"), k=5, every=50)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main directions, whitened."""
    from balanza.llm.whitening import whiten

    return whiten(table(spark, folder, "embeddings"), components=4)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among forty, after five rounds."""
    from balanza.llm.clusters import cluster

    return cluster(table(spark, folder, "embeddings"), k=40, rounds=5).drop("centroid")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    from balanza.llm.toxicity import score_toxicity

    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
