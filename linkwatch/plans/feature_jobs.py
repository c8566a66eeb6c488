"""Feature-engineering queries over documents, embeddings and the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators import features as ft
from linkwatch.operators.stattests import chi_square_p_value
from linkwatch.operators.vectors import as_doubles
from linkwatch.runtime import checked_broadcast, read_table, spread


def _docs(spark, tables_dir):
    return spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _vectors(spark, tables_dir, keep_null: bool = False) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings")
    if not keep_null:
        emb = emb.where(F.col("embedding").isNotNull())
    return emb.select("vec_id", "label", as_doubles(F.col("embedding")).alias("v"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _docs(spark, tables_dir).select("doc_id", ft.tokenize(F.col("text")).alias("tokens"))


def regex_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = ft.regex_tokens(F.col("text"))
    return _docs(spark, tables_dir).select("doc_id", toks.alias("tokens"), F.coalesce(F.size(toks), F.lit(0)).cast("int").alias("count"))


def remove_stop_words(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    toks = ft.tokenize(F.col("text"))
    return _docs(spark, tables_dir).select("doc_id", ft.remove_stop_words(toks, extra).alias("filtered"))


def ngrams(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return _docs(spark, tables_dir).select("doc_id", ft.ngrams(ft.tokenize(F.col("text")), n).alias("ngrams"))


def tfidf_features(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    docs = _docs(spark, tables_dir).select("doc_id", ft.tokenize(F.col("text")).alias("tokens"))
    return ft.tf_idf(docs, "doc_id", "tokens", num_features)


def count_vectors(spark: SparkSession, tables_dir: str, vocab_size: int = 3, min_df: int = 2) -> DataFrame:
    docs = _docs(spark, tables_dir).select("doc_id", ft.tokenize(F.col("text")).alias("tokens"))
    return ft.count_vectors(docs, "doc_id", "tokens", vocab_size, min_df)


def binarize(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    return _vectors(spark, tables_dir, True).select("vec_id", ft.binarize(F.col("v"), threshold).alias("binary"))


SPLITS = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]


def bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vectors(spark, tables_dir, True).select("vec_id", ft.bucketize(F.col("v"), SPLITS).alias("buckets"))


def quantile_buckets(spark: SparkSession, tables_dir: str, buckets: int = 3, rel_error: float = 0.001) -> DataFrame:
    """Equal-frequency buckets of l_extendedprice from approximate quantiles (one pass, then one count pass)."""
    li = read_table(spark, tables_dir, "lineitem").where(F.col("l_extendedprice").isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    splits = li.agg(F.percentile_approx("l_extendedprice", probs, int(1 / rel_error)).alias("s"))
    x = F.col("l_extendedprice")
    bucket = F.lit(buckets - 1)
    for i in range(buckets - 2, -1, -1):
        bucket = F.when(x < F.col("s")[i], F.lit(i)).otherwise(bucket)
    counted = li.crossJoin(F.broadcast(splits)).groupBy(bucket.alias("bucket"), "s").agg(F.count(F.lit(1)).alias("count"))
    lower = F.when(F.col("bucket") == 0, F.lit(None)).otherwise(F.col("s")[F.col("bucket") - 1])
    upper = F.when(F.col("bucket") == buckets - 1, F.lit(None)).otherwise(F.col("s")[F.col("bucket")])
    return counted.select(F.col("bucket").cast("int"), lower.cast("double").alias("lower"), upper.cast("double").alias("upper"), "count")


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.frequency_index(read_table(spark, tables_dir, "part"), "p_brand")


def index_to_string(index: DataFrame, indexed: DataFrame, index_col: str) -> DataFrame:
    """Inverse of :func:`string_index`: labels back from indexes."""
    return indexed.join(checked_broadcast(index.select("label", F.col("index").alias(index_col))), index_col, "left")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    part = read_table(spark, tables_dir, "part")
    idx = ft.frequency_index(part, "p_type")
    k = idx.agg(F.count(F.lit(1)).alias("_k"))
    idx = checked_broadcast(idx)
    rows = part.where(F.col("p_type").isNotNull()).join(idx, part["p_type"] == idx["label"])
    return rows.crossJoin(F.broadcast(k)).select(
        "p_partkey", F.col("index").alias("category_index"), ft.one_hot(F.col("index").cast("int"), F.col("_k")).alias("one_hot")
    )


def vector_index(spark: SparkSession, tables_dir: str, max_categories: int = 10) -> DataFrame:
    li = read_table(spark, tables_dir, "lineitem")
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("l_quantity", "l_discount", "l_tax", "l_linenumber")])
    return ft.categorical_dims(li.select(vec.alias("v")), "v", max_categories)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = read_table(spark, tables_dir, "customer")
    parts = [F.col("c_acctbal").cast("double"), F.col("c_nationkey").cast("double"), F.length("c_name").cast("double")]
    any_null = parts[0].isNull() | parts[1].isNull() | parts[2].isNull()
    features = F.when(any_null, F.lit(None)).otherwise(F.array(*parts))
    return c.select("c_custkey", features.alias("features")).select(
        "c_custkey", "features", F.when(F.col("features").isNotNull(), F.array(F.col("features")[0], F.col("features")[2])).alias("sliced")
    )


def normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = F.col("v")
    return _vectors(spark, tables_dir, True).select("vec_id", ft.normalize(v, 1).alias("l1"), ft.normalize(v, float("inf")).alias("linf"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.standard_scale(_vectors(spark, tables_dir), "v").select("vec_id", "scaled")


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.min_max_scale(_vectors(spark, tables_dir), "v").select("vec_id", "scaled")


def _position_mod_3(i):
    return F.pmod(i, F.lit(3)).cast("double")


def elementwise_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element i multiplied by the weight i mod 3 (0, 1, 2, 0, 1, 2, ...)."""
    weight = _position_mod_3
    return _vectors(spark, tables_dir).select("vec_id", ft.elementwise_product(F.col("v"), weight).alias("product"))


def polynomial_expand(spark: SparkSession, tables_dir: str, degree: int = 3) -> DataFrame:
    c = read_table(spark, tables_dir, "customer").where(F.col("c_acctbal").isNotNull() & F.col("c_nationkey").isNotNull())
    terms = [(a, t - a) for t in range(1, degree + 1) for a in range(t, -1, -1)]
    x, y = F.col("c_acctbal").cast("double"), F.col("c_nationkey").cast("double")
    mono = F.array(*[F.struct(F.lit(a).alias("exp_x"), F.lit(b).alias("exp_y"), (F.pow(x, a) * F.pow(y, b)).alias("value")) for a, b in terms])
    return c.select("c_custkey", F.explode(mono).alias("m")).select("c_custkey", "m.exp_x", "m.exp_y", "m.value")


def dct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.dct(_vectors(spark, tables_dir), "v", "coefficients").select("vec_id", "coefficients")


def pca_projection(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return ft.pca(_vectors(spark, tables_dir), "v", k).select("vec_id", "projected", "variance_share")


def chi_sq_select(spark: SparkSession, tables_dir: str, top: int = 1) -> DataFrame:
    """Chi-square independence of each categorical feature with l_returnflag; the ``top`` features selected.

    Uses the identity sum (o - e)^2 / e = sum o^2 / e - N over non-empty cells,
    so only observed (feature value, label) cells are aggregated.
    """
    li = read_table(spark, tables_dir, "lineitem").where(F.col("l_returnflag").isNotNull())
    feats = ["l_linenumber", "l_tax", "l_discount"]
    cells = li.select(
        "l_returnflag", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit("(null)")).alias("value")) for f in feats])).alias("c")
    ).groupBy("c.feature", "c.value", "l_returnflag").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("feature", "l_returnflag").agg(F.sum("o").alias("k"))
    n = cells.groupBy("feature").agg(F.sum("o").alias("n"))
    joined = cells.join(rows, ["feature", "value"]).join(cols, ["feature", "l_returnflag"]).join(n, "feature")
    # Divided first: products of three counts exceed 64 bits on large tables.
    share = (F.col("o") / F.col("r")) * (F.col("o") / F.col("k"))
    stat = joined.groupBy("feature").agg((F.sum(share * F.col("n")) - F.first("n")).alias("statistic"))
    shape = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("R")).join(cols.groupBy("feature").agg(F.count(F.lit(1)).alias("C")), "feature")
    tested = stat.join(shape, "feature").select("feature", "statistic", ((F.col("R") - 1) * (F.col("C") - 1)).cast("int").alias("df"))
    tested = tested.withColumn("p_value", chi_square_p_value("statistic", "df"))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc())
    return tested.withColumn("selected", F.row_number().over(w) <= top)


def r_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = read_table(spark, tables_dir, "customer").dropna(subset=["c_acctbal", "c_mktsegment", "c_nationkey"])
    out = ft.r_formula(c, "c_acctbal ~ c_mktsegment + c_nationkey", "c_acctbal")
    return out.select("c_custkey", "features", "label")


def svd_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All singular values of the row matrix: square roots of the eigenvalues of its Gram matrix.

    The d x d Gram matrix is one distributed aggregation; only it (model-sized)
    reaches the driver for the eigen-decomposition.
    """
    import numpy as np

    vecs = _vectors(spark, tables_dir)
    entries = ft.gram(vecs, "v").collect()
    d = 1 + max(max(r.i, r.j) for r in entries) if entries else 0
    g = np.zeros((d, d))
    for r in entries:
        g[r.i, r.j] = g[r.j, r.i] = r.dot
    vals = np.sqrt(np.clip(np.linalg.eigvalsh(g), 0, None))[::-1] if d else []
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "index int, value double")


def column_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.cosine_from_gram(ft.gram(_vectors(spark, tables_dir), "v"))


def approx_column_similarities(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Sampled similarities above ``threshold`` and the mean absolute error against exact values."""
    vecs = _vectors(spark, tables_dir)
    approx = ft.dimsum_similarities(vecs, "v", threshold)
    exact = ft.cosine_from_gram(ft.gram(vecs, "v")).withColumnRenamed("similarity", "exact")
    both = exact.join(approx, ["i", "j"], "left").fillna(0.0, ["similarity"])
    mae = both.agg(F.avg(F.abs(F.col("similarity") - F.col("exact"))).alias("mae"))
    return both.crossJoin(F.broadcast(mae)).where(F.col("exact") >= threshold).select("i", "j", "similarity", "exact", "mae")


def pair_affinity(spark: SparkSession, tables_dir: str, sigma: float = 1.0) -> DataFrame:
    return ft.pair_affinities(_vectors(spark, tables_dir), "vec_id", "v", sigma)


def word_vectors_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _docs(spark, tables_dir).where(F.col("text").isNotNull()).select("doc_id", ft.tokenize(F.col("text")).alias("tokens"))
