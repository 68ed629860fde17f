"""A corpus pipeline: reject toxic texts, remove repeated lines and near duplicates, mix, pack.

``run`` applies the stages to table ``documents`` of a folder.  Each stage works on
the documents that the one before it kept, as written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.llm.common import put_back, set_aside, stored, table
from matweave.llm.line_runs import without_repeated_runs
from matweave.llm.mixing import mixed_documents
from matweave.llm.packing import packed_pieces
from matweave.llm.queries import word_tokenizer
from matweave.llm.simhash import near_duplicates
from matweave.llm.toxicity import fit_labelled, scored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more; null texts are scored as empty."""
    model = fit_labelled(docs, table(spark, sf_dir, "labels"))
    found = scored(set_aside(docs, "doc_id", "text"), model, out="score").where("score < 0.3")
    return put_back(found, docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document has; documents left without text go, empty and null ones stay."""
    left = without_repeated_runs(set_aside(docs, "doc_id", "text", "n_chars")).where("_removed < _lines or _removed = 0")
    sizes = {"n_chars": F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")}
    return put_back(left.withColumns(sizes), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: that of the smallest id, rows without an id last."""
    numbered = set_aside(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    rows = stored(numbered, "numbered")
    classes = near_duplicates(rows, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    members = rows.select("row", "doc_id").join(classes, "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias("row"))
    return put_back(rows.join(first, "row", "left_semi"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by their target weights; repeated documents appear as often as the mix takes them, and those without words go."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2,048."""
    return packed_pieces(docs, word_tokenizer(), end_id=1, length=2048)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
