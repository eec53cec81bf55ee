"""Turn raw documents into token sequences for training, stage by stage.

Each stage takes (spark, docs as read from Parquet, folder of tables) and returns
the documents it keeps; its result is written as Parquet and read again as the next one's input,
so a stage that fails can be run again by itself.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.decontaminate import find_leaks
from roadsight.llm.folds import held_out
from roadsight.llm.language import UNKNOWN, learn_profiles, name_languages
from roadsight.llm.near_dups import near_duplicate_groups
from roadsight.llm.pieces import read_model, token_samples
from roadsight.llm.substring_dedup import cut_repeats
from roadsight.session import ensure_checkpoint_dir

#: Texts of 100 characters and more below this cosine resemble no known language.
LEAST_SCORE = 0.1


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with ``_row``, a number of their own made of their Parquet file and their place in it.

    Ids may repeat or be missing, so stages tell documents apart by this number,
    which is the same whenever the files are read.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return placed.join(F.broadcast(numbers), "_file").select(
        *docs.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias("_row"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered documents whose number is not listed, without their numbers."""
    return docs.join(rows.select(F.col("id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be named; short texts only need letters."""
    profiles = learn_profiles(docs.where(~held_out("doc_id")))
    docs = _numbered(docs)
    found = name_languages(docs, profiles, "_row")
    foreign = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE)).select("id", "lang_pred")
    long = docs.where(F.length("text") >= 100).select(F.col("_row").alias("id"))
    return _without(docs, foreign.where(F.col("lang_pred") == UNKNOWN).select("id").unionByName(
        foreign.select("id").join(long, "id", "left_semi")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; those without an id come last."""
    docs = _numbered(docs)
    groups = near_duplicate_groups(docs, "_row").join(docs.select(F.col("_row").alias("id"), "doc_id"), "id")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    return docs.join(first.select(F.col("first.id").alias("_row")), "_row", "left_semi").drop("_row")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages of 35 words and more that repeat; other texts stay as they are."""
    columns, docs = docs.columns, _numbered(docs)
    cut = cut_repeats(docs, "_row").where("n_removed > 0").select(F.col("id").alias("_row"), F.col("kept").alias("_kept"))
    return docs.join(cut, "_row", "left").withColumns({
        "text": F.coalesce("_kept", "text"),
        "n_chars": F.when(F.col("_kept").isNotNull(), F.length("_kept").cast("long")).otherwise(F.col("n_chars"))}).select(columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    docs = _numbered(docs)
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "_row"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled token sequences of every document."""
    return token_samples(docs, read_model())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents; stage results lie in a new folder below the checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
