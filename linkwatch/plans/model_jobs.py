"""Model queries: classifiers, regressors, clustering, factorisation, text models, tuning.

Inputs are read from the tables (embeddings, lineitem, orders, customer,
documents, labels).  Each query fits with Spark ML (a distributed optimiser)
and returns a DataFrame of coefficients, predictions or summary figures.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    NaiveBayesModel,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, RFormula, Tokenizer, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    IsotonicRegression,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.operators import features as ft
from linkwatch.operators import models as md
from linkwatch.operators.affinity import affinity_clusters
from linkwatch.operators.vectors import as_doubles
from linkwatch.runtime import new_work_dir, read_table, spread, stored

SEED = 17
# Tokens that one task learns word vectors from; the vectors of several tasks are averaged.
TOKENS_PER_TASK = 2_000_000
PRICE_FEATURES = ["l_quantity", "l_discount", "l_tax"]


def labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding rows with a label and a vector, as ``vec_id, label (double), v, features``."""
    e = read_table(spark, tables_dir, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return md.to_vector(e.select("vec_id", F.col("label").cast("double").alias("label"), as_doubles(F.col("embedding")).alias("v")), "v")


def price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items with extended price and its three predictors, nulls dropped, as ``label, features``."""
    li = read_table(spark, tables_dir, "lineitem").dropna(subset=["l_extendedprice", *PRICE_FEATURES])
    rows = li.select(F.col("l_extendedprice").alias("label"), *PRICE_FEATURES)
    return VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features").transform(rows)


def _split(df: DataFrame, frac: float = 0.8):
    return df.randomSplit([frac, 1 - frac], seed=SEED)


def _scored(model, test: DataFrame, keep: list[str]) -> DataFrame:
    out = model.transform(test)
    cols = [c for c in keep if c in out.columns]
    return out.select(*cols, "prediction")


# --- classifiers ----------------------------------------------------------------


def multinomial_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = labelled_vectors(spark, tables_dir)
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01).fit(data)
    return md.probabilities(model.transform(data)).select("vec_id", "label", "prediction", "probability")


def decision_tree_classifier(spark: SparkSession, tables_dir: str, impurity: str = "gini") -> DataFrame:
    train, test = _split(labelled_vectors(spark, tables_dir))
    model = DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity=impurity, seed=SEED).fit(train)
    return _scored(model, test, ["vec_id", "label"])


def random_forest_classifier(
    spark: SparkSession, tables_dir: str, num_trees: int = 20, subset: str = "auto"
) -> DataFrame:
    train, test = _split(labelled_vectors(spark, tables_dir))
    model = RandomForestClassifier(numTrees=num_trees, featureSubsetStrategy=subset, maxDepth=5, seed=SEED).fit(train)
    return _scored(model, test, ["vec_id", "label"])


def mlp_classifier(
    spark: SparkSession, tables_dir: str, hidden: int = 16, block_size: int = 128, max_iter: int = 100
) -> DataFrame:
    data = labelled_vectors(spark, tables_dir)
    classes = int(data.agg(F.max("label")).first()[0]) + 1
    dim = len(data.first().v)
    train, test = _split(data)
    model = MultilayerPerceptronClassifier(
        layers=[dim, hidden, classes], blockSize=block_size, seed=SEED, maxIter=max_iter
    ).fit(train)
    return _scored(model, test, ["vec_id", "label"])


def one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _split(labelled_vectors(spark, tables_dir))
    model = OneVsRest(classifier=LogisticRegression(maxIter=30, tol=1e-6)).fit(train)
    return _scored(model, test, ["vec_id", "label"])


# --- regressors -----------------------------------------------------------------

TERMS = ["intercept", *PRICE_FEATURES]


def _linear_summary(spark: SparkSession, model, data: DataFrame) -> DataFrame:
    s = model.evaluate(data)
    coef = [model.intercept, *model.coefficients.toArray().tolist()]
    frame = md.weights_frame(spark, TERMS, coef, "term", "coefficient")
    return frame.select("term", "coefficient", F.lit(float(s.rootMeanSquaredError)).alias("rmse"), F.lit(float(s.r2)).alias("r2"))


def linear_regression_ols(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Least squares with intercept (normal equations); the model is saved and reloaded before reporting."""
    data = price_rows(spark, tables_dir)
    model = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(data)
    path = os.path.join(model_dir or new_work_dir(spark, "ols"), "model")
    model.write().save(path)
    return _linear_summary(spark, LinearRegressionModel.load(path), data)


def linear_regression_elastic(spark: SparkSession, tables_dir: str, reg: float = 0.3, alpha: float = 0.8) -> DataFrame:
    data = price_rows(spark, tables_dir)
    # Spark divides the squared penalty by the label's deviation; both parts are set so that it drops out.
    deviation = data.agg(F.stddev("label")).first()[0] or 1.0
    both = reg * alpha + reg * (1 - alpha) * deviation
    model = LinearRegression(
        regParam=both, elasticNetParam=reg * alpha / both if both else 0.0, standardization=True, maxIter=200, tol=1e-9
    ).fit(data)
    return _linear_summary(spark, model, data)


def decision_tree_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _split(price_rows(spark, tables_dir))
    model = DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=SEED).fit(train)
    return _scored(model, test, ["label", *PRICE_FEATURES])


def random_forest_regressor(spark: SparkSession, tables_dir: str, num_trees: int = 20) -> DataFrame:
    train, test = _split(price_rows(spark, tables_dir))
    model = RandomForestRegressor(numTrees=num_trees, maxDepth=5, seed=SEED).fit(train)
    return _scored(model, test, ["label", *PRICE_FEATURES])


def gbt_regressor(spark: SparkSession, tables_dir: str, max_iter: int = 20, max_depth: int = 4) -> DataFrame:
    train, test = _split(price_rows(spark, tables_dir))
    model = GBTRegressor(maxIter=max_iter, maxDepth=max_depth, seed=SEED).fit(train)
    return _scored(model, test, ["label", *PRICE_FEATURES])


def isotonic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-decreasing least-squares fit of price against quantity, one row per distinct quantity."""
    li = read_table(spark, tables_dir, "lineitem").dropna(subset=["l_quantity", "l_extendedprice"])
    rows = li.select(F.col("l_extendedprice").alias("label"), F.col("l_quantity").alias("x"))
    model = IsotonicRegression(featuresCol="x", isotonic=True).fit(rows)
    xs = rows.select("x").distinct()
    return model.transform(xs).select("x", F.col("prediction").alias("fitted"))


def glm_fit(spark: SparkSession, tables_dir: str, family: str = "gaussian") -> DataFrame:
    """Generalised linear model of customers' balances from market segment and nation.

    The Gaussian family explains the balance itself, the binomial one whether it is positive.
    ``part`` says what a row is: a ``coefficient`` of the model (``term``, ``estimate``,
    ``std_error``, ``p_value``) or the ``prediction`` for a customer (``c_custkey``,
    ``observed``, ``estimate``). Customers with a missing value are left out.
    """
    c = read_table(spark, tables_dir, "customer").dropna(subset=["c_acctbal", "c_mktsegment", "c_nationkey"])
    response = F.col("c_acctbal").cast("double") if family == "gaussian" else (F.col("c_acctbal") > 0).cast("double")
    rows = c.select("c_custkey", "c_mktsegment", F.col("c_nationkey").cast("string").alias("c_nationkey"), response.alias("observed"))
    coded = RFormula(formula="observed ~ c_mktsegment + c_nationkey").fit(rows).transform(rows)
    groups = coded.schema["features"].metadata["ml_attr"]["attrs"].values()
    terms = [a["name"] for a in sorted((a for group in groups for a in group), key=lambda a: a["idx"])]
    model = GeneralizedLinearRegression(family=family, maxIter=50).fit(coded)
    s = model.summary
    estimates = [*model.coefficients.toArray().tolist(), model.intercept]
    table = [
        ("coefficient", term, float(e), float(se), float(p))
        for term, e, se, p in zip([*terms, "(intercept)"], estimates, s.coefficientStandardErrors, s.pValues)
    ]
    coefficients = spark.createDataFrame(table, "part string, term string, estimate double, std_error double, p_value double")
    predictions = model.transform(coded).select(
        F.lit("prediction").alias("part"), "c_custkey", "observed", F.col("prediction").alias("estimate")
    )
    return coefficients.unionByName(predictions, allowMissingColumns=True)


# --- clustering -----------------------------------------------------------------


def kmeans(spark: SparkSession, tables_dir: str, k: int = 10, init: str = "k-means||", restarts: int = 3) -> DataFrame:
    """k-means with k-means|| or random initialisation; the best of ``restarts`` seeds by cost.

    ``part`` says whether a row is a ``centre`` of the model or the ``assignment`` of a vector.
    """
    data = labelled_vectors(spark, tables_dir)
    best = None
    for r in range(restarts):
        model = KMeans(k=k, initMode=init, seed=SEED + r, maxIter=50).fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    cost, model = best
    centres = [("centre", i, c.tolist()) for i, c in enumerate(model.clusterCenters())]
    assigned = model.transform(data).select(F.lit("assignment").alias("part"), "vec_id", F.col("prediction").alias("cluster"))
    return spark.createDataFrame(centres, "part string, cluster int, centre array<double>").unionByName(
        assigned, allowMissingColumns=True
    ).withColumn("cost", F.lit(float(cost)))


def bisecting_kmeans(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    data = labelled_vectors(spark, tables_dir)
    model = BisectingKMeans(k=k, seed=SEED).fit(data)
    centres = [(i, c.tolist()) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(centres, "cluster int, centre array<double>").withColumn(
        "cost", F.lit(float(model.summary.trainingCost))
    )


def gaussian_mixture(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Mixture of ``k`` Gaussians over the embedding vectors.

    ``part`` says whether a row is a ``component`` of the model, with its weight, mean and
    covariance, or the ``assignment`` of a vector, with its membership probabilities.
    """
    data = labelled_vectors(spark, tables_dir)
    model = GaussianMixture(k=k, featuresCol="features", seed=SEED, maxIter=100, tol=0.01).fit(data)
    components = [
        ("component", i, float(w), g.mean.toArray().tolist(), g.cov.toArray().tolist())
        for i, (w, g) in enumerate(zip(model.weights, model.gaussians))
    ]
    schema = "part string, cluster int, weight double, mean array<double>, covariance array<array<double>>"
    assigned = model.transform(data).select(
        F.lit("assignment").alias("part"), "vec_id", F.col("prediction").alias("cluster"),
        vector_to_array("probability").alias("probability"),
    )
    return spark.createDataFrame(components, schema).unionByName(assigned, allowMissingColumns=True)


def power_iteration_clustering(spark: SparkSession, tables_dir: str, k: int = 3, iters: int = 20) -> DataFrame:
    """Clusters of the Gaussian pair-affinity graph of the embedding vectors."""
    vecs = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull())
    vecs = vecs.select("vec_id", as_doubles(F.col("embedding")).alias("v"))
    return affinity_clusters(vecs, "vec_id", "v", 1.0, k, iters, SEED).withColumnRenamed("id", "vec_id")


# --- text models ----------------------------------------------------------------


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    lab = read_table(spark, tables_dir, "labels").where(F.col("quality").isNotNull())
    return d.join(lab, "doc_id").select("doc_id", "text", F.col("quality").cast("double").alias("label"))


def _text_pipeline(num_features: int = 1000) -> Pipeline:
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            LogisticRegression(maxIter=20, regParam=0.001),
        ]
    )


def text_quality_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Tokenise, hash to 1,000 features, logistic regression; predictions for held-out documents."""
    train, test = _split(labelled_documents(spark, tables_dir))
    model = _text_pipeline().fit(train)
    path = os.path.join(model_dir or new_work_dir(spark, "text_model"), "model")
    model.write().save(path)
    scored = PipelineModel.load(path).transform(test)
    return md.probabilities(scored).select("doc_id", "label", "prediction", "probability")


def cross_validate(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Best grid point of the text pipeline by k-fold area under the ROC curve."""
    pipe = _text_pipeline()
    tf, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(), numFolds=folds, seed=SEED)
    model = cv.fit(labelled_documents(spark, tables_dir))
    rows = [
        (int(p[tf.numFeatures]), float(p[lr.regParam]), float(m)) for p, m in zip(grid, model.avgMetrics)
    ]
    df = spark.createDataFrame(rows, "num_features int, reg_param double, auc double")
    best = max(model.avgMetrics)
    return df.withColumn("best", F.col("auc") == F.lit(float(best)))


def train_validation_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8) -> DataFrame:
    """Best grid point of an elastic-net linear regression on one hold-out split."""
    lr = LinearRegression(maxIter=50)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build()
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(), trainRatio=ratio, seed=SEED)
    model = tvs.fit(price_rows(spark, tables_dir))
    rows = [(float(p[lr.regParam]), float(p[lr.elasticNetParam]), float(m)) for p, m in zip(grid, model.validationMetrics)]
    df = spark.createDataFrame(rows, "reg_param double, elastic_net double, rmse double")
    return df.withColumn("best", F.col("rmse") == F.lit(float(min(model.validationMetrics))))


def naive_bayes(spark: SparkSession, tables_dir: str, smoothing: float = 1.0, num_features: int = 20, model_dir: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on hashed term counts; saved, reloaded, and reported as log priors and log thetas."""
    lab = read_table(spark, tables_dir, "labels").where(F.col("quality").isNotNull())
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(lab.select("doc_id"), "doc_id", "left_semi")
    docs = spread(texts).select("doc_id", ft.tokenize(F.col("text")).alias("tokens"))
    tf = ft.tf_idf(docs, "doc_id", "tokens", num_features)
    dense = md.dense_from_sparse_rows(tf, "doc_id", "index", "tf", num_features)
    # A labelled document without text counts with no terms.
    none = F.array(*[F.lit(0.0)] * num_features)
    joined = docs.select("doc_id").join(lab, "doc_id").join(dense, "doc_id", "left")
    rows = stored(joined.select("doc_id", F.col("quality").cast("double").alias("label"), F.coalesce("v", none).alias("v")), "term_counts")
    data = md.to_vector(rows, "v")
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(data)
    path = os.path.join(model_dir or new_work_dir(spark, "naive_bayes"), "model")
    model.write().save(path)
    model = NaiveBayesModel.load(path)
    pi, theta, classes = model.pi.toArray(), model.theta.toArray(), [int(c) for c in sorted(set(r.label for r in data.select("label").distinct().collect()))]
    rows = [(c, j, float(pi[ci]), float(theta[ci][j])) for ci, c in enumerate(classes) for j in range(num_features)]
    return spark.createDataFrame(rows, "class int, feature int, log_prior double, log_theta double")


def word2vec_vectors(spark: SparkSession, tables_dir: str, size: int = 16, min_count: int = 1, word: str = "the") -> DataFrame:
    """Word vectors averaged into document vectors; the nearest words to ``word`` ride along."""
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull()).select(
        "doc_id", ft.tokenize(F.col("text")).alias("tokens")
    )
    tokens = docs.agg(F.sum(F.size("tokens"))).first()[0] or 0
    model = Word2Vec(
        vectorSize=size, minCount=min_count, inputCol="tokens", outputCol="vec", seed=SEED, maxIter=1,
        numPartitions=tokens // TOKENS_PER_TASK + 1,
    ).fit(docs)
    known = not model.getVectors().where(F.col("word") == word).isEmpty()
    near = [r.word for r in model.findSynonyms(word, 5).collect()] if known else []
    out = model.transform(docs).select("doc_id", vector_to_array("vec").alias("vector"))
    return out.withColumn("synonyms_of_query", F.array(*[F.lit(w) for w in near]).cast("array<string>"))


def lda_topics(spark: SparkSession, tables_dir: str, k: int = 5, vocab: int = 1 << 18, optimizer: str = "online") -> DataFrame:
    """Topics after tokenising, stop-word removal and counting: top terms per topic, likelihood, perplexity."""
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull()).select(
        "doc_id", ft.remove_stop_words(ft.regex_tokens(F.col("text"))).alias("tokens")
    )
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocab, minDF=2).fit(docs)
    # Every round of the fit reads the counts again.
    counted = cv.transform(docs).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    model = LDA(k=k, maxIter=20, optimizer=optimizer, seed=SEED).fit(counted)
    words = cv.vocabulary
    topics = model.describeTopics(8).collect()
    ll, lp = float(model.logLikelihood(counted)), float(model.logPerplexity(counted))
    counted.unpersist()
    rows = [(t.topic, [words[i] for i in t.termIndices], [float(w) for w in t.termWeights], ll, lp) for t in topics]
    return spark.createDataFrame(rows, "topic int, terms array<string>, weights array<double>, log_likelihood double, log_perplexity double")


# --- evaluation helpers used by the classifiers' callers -----------------------------


def accuracy(scored: DataFrame) -> float:
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)


def lloyd_kmeans(spark: SparkSession, tables_dir: str, k: int = 10, converge_dist: float = 0.001) -> DataFrame:
    """Plain k-means starting from the vectors of the ``k`` smallest vec_ids."""
    vecs = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull()).select(
        "vec_id", as_doubles(F.col("embedding")).alias("v")
    )
    initial = [r.v for r in vecs.orderBy("vec_id").limit(k).collect()]
    assigned, _ = md.lloyd_kmeans(vecs, "v", initial, converge_dist)
    return assigned.select("vec_id", "cluster")
