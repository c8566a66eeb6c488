"""Relational and descriptive queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators import relational as rel
from linkwatch.operators import sampling, vectors
from linkwatch.runtime import new_work_dir, read_table, spread

LINEITEM = "lineitem"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.word_count(spread(read_table(spark, tables_dir, "documents")))


def total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.total_words(spread(read_table(spark, tables_dir, "documents")))


def sort_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.sort_ints(spread(read_table(spark, tables_dir, "documents")))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    li = read_table(spark, tables_dir, LINEITEM)
    return rel.sum_and_count_by(li, "l_partkey", "l_quantity", "quantity")


def daily_ship_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.daily_delay(read_table(spark, tables_dir, LINEITEM), read_table(spark, tables_dir, "orders"))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.class_distribution(read_table(spark, tables_dir, "embeddings"), "label")


def describe_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.describe(read_table(spark, tables_dir, "orders"), "o_totalprice")


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.column_stats(read_table(spark, tables_dir, "embeddings"), "embedding")


def label_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.label_correlations(read_table(spark, tables_dir, "embeddings"), "embedding", "label")


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive row numbers of documents in doc_id order (doc_id is unique, so no ties)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return rel.zip_with_index(docs, ["doc_id"]).select("idx", "doc_id")


def unmatched_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.bag_difference(
        read_table(spark, tables_dir, LINEITEM), read_table(spark, tables_dir, "part"), "l_partkey", "p_partkey"
    )


def cells_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rel.to_cells(read_table(spark, tables_dir, "customer"), "c_custkey")


def bernoulli_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    return sampling.bernoulli_sample(read_table(spark, tables_dir, LINEITEM), fraction, seed)


DEFAULT_FRACTIONS = {"A": 0.1, "N": 0.2, "R": 0.3}


def stratified_sample(spark: SparkSession, tables_dir: str, fractions=None, seed: int = 7) -> DataFrame:
    return sampling.stratified_sample_with_replacement(
        read_table(spark, tables_dir, LINEITEM), "l_returnflag", fractions or DEFAULT_FRACTIONS, seed
    )


def exact_stratified_sample(
    spark: SparkSession, tables_dir: str, fractions=None, seed: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Per-stratum report; the sampled rows are written to ``out_dir`` (default: a new shared folder)."""
    report, sample = sampling.exact_stratified_sample(
        read_table(spark, tables_dir, LINEITEM), "l_returnflag", fractions or DEFAULT_FRACTIONS, seed
    )
    sample.write.mode("errorifexists").parquet(out_dir or new_work_dir(spark, "exact_sample"))
    return report


def random_split(spark: SparkSession, tables_dir: str, weights=(0.7, 0.3), seed: int = 7) -> DataFrame:
    return sampling.random_split(read_table(spark, tables_dir, LINEITEM), list(weights), seed)


def ratings_summary(ratings: DataFrame) -> DataFrame:
    return rel.rating_summary(ratings, "user", "item")


def teenagers(people: DataFrame) -> DataFrame:
    """Records aged 13 to 19 (bounds included) with their city."""
    return people.where(F.col("age").between(13, 19)).select("name", "age", F.col("address.city").alias("city"))


def keys_below_ten(kv: DataFrame, spark: SparkSession) -> DataFrame:
    """Stored rows with key < 10 joined to the generated records ``(k, 'val_k')`` for k = 1..100."""
    records = spark.range(1, 101).select(
        F.col("id").alias("key"), F.concat(F.lit("val_"), F.col("id").cast("string")).alias("record_value")
    )
    return kv.where(F.col("key") < 10).join(records, "key").select("key", "value", "record_value")


# Reference SQL (DuckDB dialect) over views named after the tables.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) GROUP BY word
"""

TOTAL_WORDS_SQL = """
SELECT coalesce(sum(len(list_filter(regexp_split_to_array(text, '[ \t]'), lambda x: x <> ''))), 0) AS words,
       count(text) AS documents
FROM documents
"""

SORT_INTS_SQL = """
SELECT row_number() OVER (ORDER BY v) - 1 AS pos, v AS value
FROM (SELECT TRY_CAST(t AS BIGINT) AS v
      FROM (SELECT unnest(string_split(text, ' ')) AS t FROM documents)
      WHERE regexp_full_match(t, '-?[0-9]+'))
WHERE v IS NOT NULL
"""

SALES_BY_PRODUCT_SQL = """
SELECT l_partkey, sum(l_quantity) AS quantity, count(*) AS lines FROM lineitem GROUP BY l_partkey
"""

DAILY_SHIP_DELAY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS order_date, count(*) AS lines,
       avg(date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE))) AS mean_delay,
       avg(l_quantity) AS mean_quantity
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
GROUP BY 1
"""

CLASS_DISTRIBUTION_SQL = """
SELECT label, CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER) AS index, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM embeddings WHERE label IS NOT NULL GROUP BY label
"""

DESCRIBE_COLUMN_SQL = """
SELECT count(o_totalprice) AS count, avg(o_totalprice) AS mean, stddev_samp(o_totalprice) AS stddev,
       min(o_totalprice) AS min, max(o_totalprice) AS max
FROM orders
"""

_FULL_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, label, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = (SELECT max(len(embedding)) FROM embeddings)),
cells AS (
  SELECT vec_id, label, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS dim,
         coalesce(CAST(unnest(embedding) AS DOUBLE), 0.0) AS x
  FROM v)
"""

COLUMN_STATS_SQL = _FULL_VECTORS_SQL + """
SELECT dim, avg(x) AS mean, var_samp(x) AS variance, count(*) FILTER (WHERE x <> 0) AS nonzeros,
       max(x) AS max, min(x) AS min
FROM cells GROUP BY dim
"""

LABEL_CORRELATIONS_SQL = _FULL_VECTORS_SQL + """
SELECT dim, CASE WHEN var_samp(x) = 0 OR var_samp(CAST(label AS DOUBLE)) = 0 THEN 'NaN'::DOUBLE
                 ELSE corr(x, CAST(label AS DOUBLE)) END AS corr
FROM cells WHERE label IS NOT NULL GROUP BY dim
"""

ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY doc_id) - 1 AS idx, doc_id FROM documents
"""

UNMATCHED_LINEITEM_SQL = """
SELECT * FROM lineitem l
WHERE NOT EXISTS (SELECT 1 FROM part p WHERE p.p_partkey IS NOT DISTINCT FROM l.l_partkey)
"""
