"""Feature engineering on text and vector columns.

Text and array transforms are Spark SQL expressions (higher-order array
functions), so they run inside codegen without Python.  Fitted quantities
(vocabularies, per-dimension statistics, category indexes) are small
aggregates joined back as one broadcast row or a small lookup table.
Transforms with an exact Spark ML counterpart (DCT, PCA, RFormula) use it.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import DCT, PCA, RFormula
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.runtime import checked_broadcast

# ASCII white space of Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# Default stop words: short English function words removed before counting.
DEFAULT_STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "he", "in", "is", "it", "its",
    "of", "on", "that", "the", "to", "was", "were", "will", "with",
]


def tokenize(text: Column) -> Column:
    """Lower-case and split at every ASCII white-space character; trailing empty tokens dropped."""
    stripped = F.regexp_replace(F.lower(text), f"(?:{ASCII_WS})+\\z", "")
    # An empty text is one empty token; a text of white space alone has none.
    return F.when((stripped == "") & (text != ""), F.array().cast("array<string>")).otherwise(F.split(stripped, ASCII_WS, -1))


def regex_tokens(text: Column) -> Column:
    """Maximal runs of ASCII word characters, lower-cased."""
    pieces = F.split(text, "[^A-Za-z0-9_]+", -1)
    return F.transform(F.filter(pieces, lambda t: F.length(t) > 0), lambda t: F.lower(t))


def remove_stop_words(tokens: Column, extra: list[str] | None = None) -> Column:
    """Tokens without stop words (matched ignoring case)."""
    stop = F.array(*[F.lit(w.lower()) for w in [*DEFAULT_STOP_WORDS, *(extra or [])]])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, F.lower(t)))


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Runs of ``n`` consecutive tokens joined by one space; empty when there are fewer tokens."""

    def grams(t: Column) -> Column:
        count = F.size(t) - n
        joined = F.transform(F.sequence(F.lit(0), count), lambda i: F.array_join(F.array(*[t[i + k] for k in range(n)]), " "))
        return F.when(count < 0, F.array().cast("array<string>")).otherwise(joined)

    # Bound to a variable, the tokens are made once per row instead of once per run.
    return F.when(tokens.isNotNull(), F.transform(F.array(tokens), grams)[0])


def hashed_counts(docs: DataFrame, id_col: str, tokens_col: str, num_features: int) -> DataFrame:
    """``id, index, tf``: term counts by MurmurHash3 (x86, 32-bit, seed 42) of the UTF-8 bytes modulo ``num_features``."""
    from pyspark.ml.feature import HashingTF

    hashed = HashingTF(numFeatures=num_features, inputCol=tokens_col, outputCol="_tf").transform(
        docs.where(F.col(tokens_col).isNotNull()).select(id_col, tokens_col)
    )
    entries = F.unwrap_udt("_tf")
    return hashed.select(id_col, F.explode(F.arrays_zip(entries["indices"].alias("i"), entries["values"].alias("v"))).alias("e")).select(
        id_col, F.col("e.i").alias("index"), F.col("e.v").alias("tf")
    )


def tf_idf(docs: DataFrame, id_col: str, tokens_col: str, num_features: int) -> DataFrame:
    """``doc, index, tf, tfidf`` with idf = ln((m + 1) / (df + 1)), m the documents with tokens."""
    m = docs.where(F.col(tokens_col).isNotNull()).agg(F.count(F.lit(1)).alias("_m"))
    tf = hashed_counts(docs, id_col, tokens_col, num_features)
    df = tf.groupBy("index").agg(F.count(F.lit(1)).alias("_df"))
    idf = df.crossJoin(F.broadcast(m)).select(
        "index", F.log((F.col("_m") + 1) / (F.col("_df") + 1)).alias("_idf")
    )
    return tf.join(F.broadcast(idf), "index").select(id_col, "index", "tf", (F.col("tf") * F.col("_idf")).alias("tfidf"))


def document_frequencies(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """``term, _df``: in how many documents each term occurs; rows with one id are one document.

    Terms are counted inside their rows, so only sums travel; rows are only matched by id where ids repeat.
    """
    same = lambda repeated: docs[id_col].eqNullSafe(repeated["_of"])
    repeated = docs.groupBy(F.col(id_col).alias("_of")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_of")
    repeated = checked_broadcast(repeated)
    terms = F.explode(F.array_distinct(tokens_col)).alias("term")
    single = docs.join(repeated, same(repeated), "left_anti").select(terms)
    merged = docs.join(repeated, same(repeated), "left_semi").select(id_col, terms).distinct().select("term")
    return single.union(merged).groupBy("term").agg(F.count(F.lit(1)).alias("_df"))


def count_vectors(docs: DataFrame, id_col: str, tokens_col: str, vocab_size: int, min_df: int) -> DataFrame:
    """Counts of vocabulary terms per document; the vocabulary is the ``vocab_size`` most frequent
    terms among those in at least ``min_df`` documents (ties by term)."""
    terms = docs.select(id_col, F.explode(tokens_col).alias("term"))
    totals = terms.groupBy("term").agg(F.count(F.lit(1)).alias("_total"))
    stats = totals.join(document_frequencies(docs, id_col, tokens_col), "term")
    vocab = stats.where(F.col("_df") >= min_df).orderBy(F.col("_total").desc(), F.col("term").asc()).limit(vocab_size)
    vocab = vocab.select(
        "term", (F.row_number().over(Window.orderBy(F.col("_total").desc(), F.col("term").asc())) - 1).cast("int").alias("term_index")
    )
    return terms.join(F.broadcast(vocab), "term").groupBy(id_col, "term", "term_index").agg(F.count(F.lit(1)).cast("double").alias("count"))


def binarize(v: Column, threshold: float) -> Column:
    return F.transform(v, lambda x: F.when(~F.isnan(x) & (x > threshold), 1.0).otherwise(0.0))


def bucketize(v: Column, splits: list[float]) -> Column:
    """Bucket index of every element; the last bucket includes +inf; NaN gets ``len(splits) - 1``."""
    nan_bucket = float(len(splits) - 1)

    def one(x):
        b = F.lit(float(len(splits) - 2))
        for i in range(len(splits) - 2, 0, -1):
            b = F.when(x < splits[i], float(i - 1)).otherwise(b)
        return F.when(F.isnan(x), nan_bucket).otherwise(b)

    return F.transform(v, one)


def normalize(v: Column, p: float) -> Column:
    """Divide by the L1 norm (p = 1) or the maximum absolute element (p = inf); zero vectors stay zero."""
    absv = F.transform(v, lambda x: F.abs(x))
    norm = F.aggregate(absv, F.lit(0.0), lambda a, x: a + x) if p == 1 else F.array_max(absv)
    return F.transform(v, lambda x: F.when(norm == 0, x).otherwise(x / norm))


def dim_stats(df: DataFrame, vec: str) -> DataFrame:
    """One row: arrays ``std``, ``min``, ``max`` per dimension (sample std), computed by one aggregate."""
    cells = df.select(F.posexplode(vec).alias("i", "x"))
    per = cells.groupBy("i").agg(F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    return per.agg(
        F.sort_array(F.collect_list(F.struct("i", "s", "lo", "hi"))).alias("_d")
    ).select(
        F.transform("_d", lambda d: d["s"]).alias("std"),
        F.transform("_d", lambda d: d["lo"]).alias("min"),
        F.transform("_d", lambda d: d["hi"]).alias("max"),
    )


def standard_scale(df: DataFrame, vec: str) -> DataFrame:
    stats = dim_stats(df, vec)
    scaled = F.zip_with(F.col(vec), F.col("std"), lambda x, s: F.when((s == 0) | s.isNull(), 0.0).otherwise(x / s))
    return df.crossJoin(F.broadcast(stats)).withColumn("scaled", scaled).drop("std", "min", "max")


def min_max_scale(df: DataFrame, vec: str) -> DataFrame:
    stats = dim_stats(df, vec)
    lohi = F.arrays_zip(F.col("min").alias("lo"), F.col("max").alias("hi"))
    scaled = F.zip_with(
        F.col(vec), lohi, lambda x, b: F.when(b["hi"] == b["lo"], 0.5).otherwise((x - b["lo"]) / (b["hi"] - b["lo"]))
    )
    return df.crossJoin(F.broadcast(stats)).withColumn("scaled", scaled).drop("std", "min", "max")


def elementwise_product(v: Column, weight) -> Column:
    """Element i times ``weight(i)`` (a function of the position)."""
    return F.transform(v, lambda x, i: x * weight(i))


def dct(df: DataFrame, vec: str, out: str, inverse: bool = False) -> DataFrame:
    """Orthonormal DCT-II (or its inverse) of every vector."""
    tx = DCT(inverse=inverse, inputCol="_v", outputCol="_d")
    return tx.transform(df.withColumn("_v", array_to_vector(vec))).withColumn(out, vector_to_array("_d")).drop("_v", "_d")


def pca(df: DataFrame, vec: str, k: int) -> DataFrame:
    """Projection on the top ``k`` principal components (not centred) and each one's variance share."""
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(df.withColumn("_v", array_to_vector(vec)))
    share = F.array(*[F.lit(float(x)) for x in model.explainedVariance])
    out = model.transform(df.withColumn("_v", array_to_vector(vec)))
    return out.withColumn("projected", vector_to_array("_p")).withColumn("variance_share", share).drop("_v", "_p")


def frequency_index(df: DataFrame, col: str) -> DataFrame:
    """``label, count, index`` of non-null values, most frequent first, ties by label."""
    from linkwatch.operators.relational import zip_with_index

    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    ranked = zip_with_index(counts.withColumn("_neg", -F.col("count")), ["_neg", "label"], "index")
    return ranked.select("label", "count", F.col("index").cast("double").alias("index"))


def one_hot(index: Column, size: Column) -> Column:
    """Indicator vector of length ``size - 1``; the last category is all zeros."""
    cells = F.transform(F.sequence(F.lit(0), size - 2), lambda i: F.when(i == index, 1.0).otherwise(0.0))
    return F.when(size <= 1, F.array().cast("array<double>")).otherwise(cells)


def categorical_dims(df: DataFrame, vec: str, max_categories: int) -> DataFrame:
    """``dim, value, category`` for dimensions with at most ``max_categories`` distinct values.

    Categories are the sorted values, except that 0.0 always gets category 0.
    """
    values = df.select(F.posexplode(vec).alias("dim", "value")).distinct()
    # Distinct values per dimension by aggregation, so a continuous dimension's values are
    # counted in parallel; only dimensions with few values are ranked.
    small = values.groupBy("dim").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_categories)
    cats = values.join(F.broadcast(small.select("dim")), "dim")
    w = Window.partitionBy("dim").orderBy((F.col("value") != 0).cast("int"), "value")
    return cats.select(F.col("dim").cast("int"), "value", (F.row_number().over(w) - 1).cast("int").alias("category"))


def r_formula(df: DataFrame, formula: str, label: str) -> DataFrame:
    """Label and feature array from an R model formula (strings one-hot encoded, last level dropped)."""
    model = RFormula(formula=formula, featuresCol="_f", labelCol="_l", stringIndexerOrderType="frequencyDesc").fit(df)
    out = model.transform(df)
    return out.withColumn("features", vector_to_array("_f")).withColumn("label", F.col("_l")).drop("_f", "_l")


def gram(df: DataFrame, vec: str) -> DataFrame:
    """``i, j, dot`` for i <= j: column dot products of the row matrix.

    Each partition multiplies its own rows (X_p^T X_p with NumPy on Arrow
    batches) and emits one partial d x d triangle; a final aggregation sums
    the partitions, so the shuffle holds partitions x d(d+1)/2 numbers.
    """
    import numpy as np
    import pandas as pd

    def partial(batches):
        acc = None
        for b in batches:
            if len(b) == 0:
                continue
            x = np.stack(b["_x"].to_numpy())
            g = x.T @ x
            acc = g if acc is None else acc + g
        if acc is not None:
            i, j = np.triu_indices(acc.shape[0])
            yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "dot": acc[i, j]})

    parts = df.select(F.col(vec).alias("_x")).mapInPandas(partial, "i int, j int, dot double")
    return parts.groupBy("i", "j").agg(F.sum("dot").alias("dot"))


def cosine_from_gram(g: DataFrame) -> DataFrame:
    norms = g.where(F.col("i") == F.col("j")).select(F.col("i").alias("_k"), F.sqrt("dot").alias("_n"))
    ni = norms.select(F.col("_k").alias("i"), F.col("_n").alias("ni"))
    nj = norms.select(F.col("_k").alias("j"), F.col("_n").alias("nj"))
    off = g.where(F.col("i") < F.col("j")).join(F.broadcast(ni), "i").join(F.broadcast(nj), "j")
    return off.where((F.col("ni") > 0) & (F.col("nj") > 0)).select(
        F.col("i").cast("int"), F.col("j").cast("int"), (F.col("dot") / (F.col("ni") * F.col("nj"))).alias("similarity")
    )


def dimsum_similarities(df: DataFrame, vec: str, threshold: float, seed: int = 11) -> DataFrame:
    """Sampled column cosine similarities (DIMSUM): products of column pairs are kept with
    probability shrinking with the columns' norms, so heavy columns cost less; pairs whose
    similarity is above ``threshold`` are estimated with bounded relative error."""
    n = df.count()
    gamma = 10 * math.log(max(n, 2)) / threshold
    sg = math.sqrt(gamma)
    stats = df.select(F.posexplode(vec).alias("i", "x")).groupBy("i").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    norms = stats.agg(F.sort_array(F.collect_list(F.struct("i", "norm"))).alias("_s")).select(
        F.transform("_s", lambda s: s["norm"]).alias("_norm")
    )
    rows = df.crossJoin(F.broadcast(norms)).select(F.col(vec).alias("v"), "_norm", F.monotonically_increasing_id().alias("_r"))
    cells = rows.select("_r", "_norm", F.posexplode("v").alias("i", "x")).where(F.col("x") != 0)
    cells = cells.select("_r", "i", "x", F.col("_norm")[F.col("i")].alias("ni"))
    a = cells.select("_r", F.col("i").alias("i"), F.col("x").alias("xi"), F.col("ni"))
    b = cells.select("_r", F.col("i").alias("j"), F.col("x").alias("xj"), F.col("ni").alias("nj"))
    prod = a.join(b, "_r").where(F.col("i") < F.col("j"))
    p = F.least(F.lit(1.0), F.lit(sg) / F.col("ni")) * F.least(F.lit(1.0), F.lit(sg) / F.col("nj"))
    scale = F.least(F.lit(sg), F.col("ni")) * F.least(F.lit(sg), F.col("nj"))
    kept = prod.where(F.rand(seed) < p).select("i", "j", (F.col("xi") * F.col("xj") / scale).alias("c"))
    return kept.groupBy(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j")).agg(F.sum("c").alias("similarity"))


def pair_affinities(df: DataFrame, id_col: str, vec: str, sigma: float, block_rows: int = 1000) -> DataFrame:
    """Gaussian similarity exp(-|a - b|^2 / (2 sigma^2)) of every pair of rows with a < b.

    Rows are packed into blocks of about ``block_rows``. Every two blocks meet under one key of
    an equi-join, and their pairs are computed together as arrays, so that a task never holds
    more than two blocks. Vectors of different length have a null similarity.
    """
    import numpy as np
    import pyarrow as pa

    rows = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(vec).alias("_v"))
    blocks = rows.count() // block_rows + 1
    packed = rows.groupBy(F.pmod(F.xxhash64("_id"), F.lit(blocks)).alias("_b")).agg(F.collect_list(F.struct("_id", "_v")).alias("_rows"))
    left = packed.select(F.col("_b").alias("_lo"), F.explode(F.sequence("_b", F.lit(blocks - 1))).alias("_hi"), F.col("_rows").alias("a"))
    right = packed.select(F.explode(F.sequence(F.lit(0).cast("long"), "_b")).alias("_lo"), F.col("_b").alias("_hi"), F.col("_rows").alias("b"))

    def matrix(cell):
        cells = cell.values
        ids, lists = cells.field("_id").to_numpy(), cells.field("_v")
        sizes = lists.value_lengths().to_numpy()
        out = np.zeros((len(ids), int(sizes.max())))
        out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        return ids, sizes, out

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                (src, n, a), (dst, m, b) = (matrix(batch.column(c)[k]) for c in (1, 2))
                same = batch.column(0)[k].as_py()
                width = max(a.shape[1], b.shape[1])
                a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
                step = max(1, 250_000 // len(dst))
                for i in range(0, len(src), step):
                    part = slice(i, i + step)
                    d = np.zeros((len(src[part]), len(dst)))
                    for x, y in zip(a[part].T, b.T):
                        d += (x[:, None] - y) ** 2
                    smaller = src[part, None] < dst
                    p, q = np.nonzero(smaller if same else src[part, None] != dst)
                    ordered = smaller[p, q]
                    one, two = src[part][p], dst[q]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.where(ordered, one, two)), pa.array(np.where(ordered, two, one)),
                            pa.array(np.exp(-d[p, q] / (2 * sigma * sigma)), mask=n[part][p] != m[q]),
                        ],
                        ["src", "dst", "similarity"],
                    )

    met = left.hint("merge").join(right, ["_lo", "_hi"]).select((F.col("_lo") == F.col("_hi")).alias("same"), "a", "b")
    kind = df.schema[id_col].dataType.simpleString()
    return met.mapInArrow(compare, f"src {kind}, dst {kind}, similarity double")
