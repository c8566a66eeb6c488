"""The operators applied to the tables ``documents``, ``pages`` and ``benchmark`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.llm import (
    contamination, html_content, jaccard_join, lexical_search, lm_scoring, packing, periodic_runs, piece_sampling,
    quality, repeated_text, warc,
)
from linkwatch.runtime import new_work_dir, read_table


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return lm_scoring.score_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's payload as found in web archives that were written and read back."""
    folder = new_work_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled subword segmentations of every document."""
    return piece_sampling.sample_segmentations(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_content.extract_main_text(read_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents hold."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"), with_text=False).withColumnRenamed(
        "kept", "kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return contamination.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    ).withColumn("share", F.round("share", 6))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item, by weighted terms."""
    return lexical_search.rank_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the most repetitive one, and digests of all runs and of the text without them."""
    more_periods = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.try_element_at(
        F.array_sort("runs", lambda a, b: F.when(more_periods(a, b), -1).when(more_periods(b, a), 1).when(
            F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]), -1).otherwise(1)),
        F.lit(1),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return periodic_runs.periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), with_ids=False)
