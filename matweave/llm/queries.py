"""The corpus operators as jobs over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.llm import (
    filter_audit,
    line_runs,
    merkle,
    mixing,
    packing,
    permutation_index,
    phrases,
    repeats,
    setsketch,
    simhash,
    token_files,
    toxicity,
)
from matweave.llm.common import table


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus' flat files, with their checksum."""
    return token_files.token_file_offsets(table(spark, base_dir, "documents"), word_tokenizer(), end_id=2)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.packed_pieces(table(spark, base_dir, "documents"), word_tokenizer(), end_id=1, length=2048)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and class of near duplicates."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_report(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_runs.line_report(table(spark, base_dir, "documents"))


def document_phrase_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents and of their edited versions."""
    return phrases.phrase_fingerprints(table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    return permutation_index.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without windows of 20 words that occur earlier."""
    return repeats.repeat_report(table(spark, base_dir, "documents"))


def text_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source, for every order in which they can run."""
    return filter_audit.filter_audit(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle manifest of all documents by source, and what it says of changed texts."""
    return merkle.proof_report(table(spark, base_dir, "documents"))


def documents_by_shared_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's component of texts that share at least 85% of their five-word shingles."""
    return setsketch.near_duplicates(table(spark, base_dir, "documents"))
