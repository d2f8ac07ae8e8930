"""Turns the table of documents into token sequences for training, stage by stage.

Each stage is a function of (spark, documents so far, base folder). All but the last return
documents with the columns of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm import piece_encoding, quality_votes, repeated_lines, shingle_links, source_mixing
from firmlink.llm.texts import documents
from firmlink.llm.vocabulary import default_path, read_vocabulary
from firmlink.session import snapshot


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules find good."""
    return quality_votes.keep_good(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one has, too, and with their new lengths."""
    kind = docs.schema["n_chars"].dataType
    return repeated_lines.delete_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(kind))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return shingle_links.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of each document, with an end id."""
    return piece_encoding.encode_documents(docs, read_vocabulary(default_path()))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over ``documents``; each stage's result is written before the next begins."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir), "stage")
    return docs
