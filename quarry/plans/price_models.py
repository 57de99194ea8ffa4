"""Listing price models: features, splits, linear models, trees and classifiers.

Preparation steps are fitted on training rows only and applied unchanged to
every row.  Linear models and their cross-validation run from per-fold
co-moments (one scan of the data for a whole grid); tree ensembles and
classifiers are MLlib estimators.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import linear as L
from ..operators import margin as M
from ..session import scratch_path
from ..sources.delimited import write_export
from ..sources.tables import row_count_at_most
from . import listings as LS

CATEGORIES = ["room_type", "property_type", "bed_type", "neighbourhood_cleansed"]
NUMBERS = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "extra_people", "minimum_nights",
           "availability_30", "number_of_reviews", "review_scores_rating", "host_days"]
FEATURES = CATEGORIES + NUMBERS
MAX_LEVELS = 100000
SEED = 11


# ---------------------------------------------------------------- splits

def hash_unit(key, seed: int):
    """A uniform value in [0, 1) fixed by (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)


def listings_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """Train or test per distinct listing, fixed by (seed, listing_id)."""
    ids = LS.listings(spark, folder).select("listing_id").distinct()
    return ids.select("listing_id", F.when(hash_unit(F.col("listing_id"), seed) < test, "test")
                      .otherwise("train").alias("split"))


def listings_three_way_split(spark: SparkSession, folder: str, test: float = 0.2, validation: float = 0.15,
                             seed: int = SEED) -> DataFrame:
    """Train, validation or test per distinct listing: test first, then validation of the rest."""
    ids = LS.listings(spark, folder).select("listing_id").distinct()
    u = hash_unit(F.col("listing_id"), seed)
    return ids.select("listing_id", F.when(u < test, "test").when(u < test + (1 - test) * validation, "validation")
                      .otherwise("train").alias("split"))


# ---------------------------------------------------------------- feature matrix

def _training(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def fit_features(train: DataFrame) -> dict:
    """Category dictionaries, modes, means and deviations from training rows (all bounded)."""
    levels = {}
    for c in CATEGORIES:
        distinct = train.where(F.col(c).isNotNull()).select(c).distinct()
        if not row_count_at_most(distinct, MAX_LEVELS):
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
        vals = sorted((r[c] for r in distinct.collect()), key=lambda s: s.encode("utf-8"))
        levels[c] = vals
    coded = _code(train, levels)
    modes = coded.agg(*[F.mode(c, True).alias(c) for c in FEATURES]).first().asDict()
    filled = _impute(coded, modes)
    st = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    return {"levels": levels, "modes": modes,
            "mean": {c: st[f"m_{c}"] for c in FEATURES}, "sd": {c: st[f"s_{c}"] for c in FEATURES}}


def _code(df: DataFrame, levels: dict) -> DataFrame:
    out = df
    for c, vals in levels.items():
        m = F.create_map(*[x for i, v in enumerate(vals) for x in (F.lit(v), F.lit(float(i)))])
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                             .otherwise(F.coalesce(m[F.col(c)], F.lit(float(len(vals))))))
    return out


def _impute(df: DataFrame, modes: dict) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in FEATURES],
                     *[F.coalesce(F.col(c).cast("double"), F.lit(modes[c])).alias(c) for c in FEATURES])


def apply_features(df: DataFrame, fitted: dict, *kept: str) -> DataFrame:
    """Coded, imputed and standardised features of each row, and the columns ``kept``."""
    filled = _impute(_code(df, fitted["levels"]), fitted["modes"])
    zs = []
    for c in FEATURES:
        sd = fitted["sd"][c]
        z = (F.col(c) - F.lit(fitted["mean"][c])) / F.lit(sd) if sd else F.lit(0.0)
        zs.append(z)
    return filled.select("listing_id", "split", F.array(*zs).alias("features"), F.col("price").alias("label"), *kept)


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with a price, host days and the stand-in split (ids divisible by 5 test)."""
    df = LS.listings(spark, folder).where(F.col("price").isNotNull())
    return df.select("listing_id", "price", *[c for c in FEATURES if c != "host_days"],
                     C.days_until(F.col("host_since")).alias("host_days"),
                     F.when(F.pmod("listing_id", F.lit(5)) != 0, "train").otherwise("test").alias("split"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows = model_rows(spark, folder).cache()
    return apply_features(rows, fit_features(_training(rows)))


def listings_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready features fitted on training rows: codes, mode imputation, z-scores."""
    return feature_matrix(spark, folder)


# ---------------------------------------------------------------- linear models

def _cols(n: int, label: str = "label"):
    return [F.col("features")[i] for i in range(n)] + [F.col(label)]


def metrics_of(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MSE, RMSE, MAE, median absolute error, R squared (around the actual mean), means."""
    e = F.col(predicted) - F.col(actual)
    g = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                 F.percentile(F.abs(e), 0.5).alias("median_ae"), F.sum(e * e).alias("sse"),
                 F.var_pop(actual).alias("va"), F.avg(actual).alias("mean_actual"),
                 F.avg(predicted).alias("mean_predicted"))
    sst = F.col("va") * F.col("n")
    return g.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae", "median_ae",
                    F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"), "mean_actual", "mean_predicted")


def ols_predictions(fm: DataFrame) -> DataFrame:
    n = len(FEATURES)
    m = L.comoments(_training(fm), _cols(n))[None]
    fit = L.ols(m)
    pred = L.predict_expr(fit, [F.col("features")[i] for i in range(n)])
    return fm.where(F.col("split") == "test").select("listing_id", F.col("label").alias("actual"),
                                                     pred.alias("predicted"))


def price_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of a least-squares price model."""
    return metrics_of(ols_predictions(feature_matrix(spark, folder)))


def _fold_moments(train: DataFrame, folds: int, seed: int, cols) -> dict:
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("listing_id")), F.lit(folds))
    return L.comoments(train.withColumn("__fold", fold), cols, by="__fold")


def choose_lasso(train: DataFrame, n: int, folds: int = 10) -> tuple[list[float], list[float], int, L.LinearFit]:
    """Twenty penalties, their cross-validated squared errors, the best one's place and its model, from one pass of fold moments."""
    per_fold = _fold_moments(train, folds, SEED, _cols(n))
    total = L.total(per_fold)
    alphas = [float(a) for a in np.logspace(-15, -5, 20)]
    scores = [float(np.mean([L.sse_on(part, L.lasso(total.minus(part), a), list(range(n))) / part.n for part in per_fold.values()])) for a in alphas]
    best = min(range(len(alphas)), key=lambda i: (scores[i], -alphas[i]))
    return alphas, scores, best, L.lasso(total, alphas[best])


def price_lasso_grid(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """L1 price models over 20 penalties, tuned by 10-fold cross-validated squared error."""
    fm = feature_matrix(spark, folder).cache()
    n = len(FEATURES)
    alphas, scores, best, fit = choose_lasso(_training(fm), n, folds)
    test = L.comoments(fm.where(F.col("split") == "test"), _cols(n))[None]
    test_mse = L.sse_on(test, fit, list(range(n))) / test.n if test.n else None
    rows = [(a, s, i == best, test_mse if i == best else None) for i, (a, s) in enumerate(zip(alphas, scores))]
    return spark.createDataFrame(rows, "alpha double, mean_cv_mse double, chosen boolean, test_mse double")


def log_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares on log10(price); held-out errors on the log and price scales."""
    fm = feature_matrix(spark, folder).where(F.col("label") > 0).withColumn("__y", F.log10("label")).cache()
    n = len(FEATURES)
    m = L.comoments(_training(fm), _cols(n, "__y"))[None]
    fit = L.ols(m)
    pred = L.predict_expr(fit, [F.col("features")[i] for i in range(n)])
    test = fm.where(F.col("split") == "test").select(F.col("__y").alias("ya"), pred.alias("yp"), "label")
    log = metrics_of(test, "ya", "yp").select(F.lit("log10").alias("scale"), "n", "mse", "rmse", "mae", "r2")
    back = test.select(F.col("label").alias("a"), F.pow(F.lit(10.0), "yp").alias("p"))
    price = metrics_of(back, "a", "p").select(F.lit("price").alias("scale"), "n", "mse", "rmse", "mae", "r2")
    return log.unionByName(price)


def price_feature_elimination(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Recursive elimination of the weakest least-squares feature, scored by 5-fold CV R squared."""
    fm = feature_matrix(spark, folder)
    n = len(FEATURES)
    per_fold = _fold_moments(_training(fm), folds, SEED, _cols(n))
    total = L.total(per_fold)
    current = list(range(n))
    rows = []
    rnd = 0
    while current:
        scores = []
        for part in per_fold.values():
            fit = L.ols(total.minus(part), current)
            sse = L.sse_on(part, fit, current)
            sst = part.comoment[-1, -1]
            scores.append(1 - sse / sst if sst > 0 else float("nan"))
        score = float(np.nanmean(scores))
        fit = L.ols(total, current)
        removed = None
        if len(current) > 1:
            mags = [abs(w) if not math.isnan(w) else -1.0 for w in fit.coef]
            low = min(mags)
            j = max(i for i, v in enumerate(mags) if v == low)
            removed = current[j]
        rows.append([rnd, len(current), FEATURES[removed] if removed is not None else None, score])
        if removed is None:
            break
        current = [c for c in current if c != removed]
        rnd += 1
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -rows[i][1]))
    return spark.createDataFrame([tuple(r) + (i == best,) for i, r in enumerate(rows)],
                                 "round int, n_features int, removed string, mean_cv_r2 double, chosen boolean")


# ---------------------------------------------------------------- trees

def _vectors(fm: DataFrame) -> DataFrame:
    return fm.withColumn("fv", array_to_vector("features"))


def tree_rules(model, names: list[str]) -> list[tuple]:
    """Nodes of a fitted MLlib regression tree as rows: id, depth, split, children, rows, prediction."""
    out = []

    def walk(node, depth):
        nid = len(out)
        out.append(None)
        rows = int(node.impurityStats().count())
        pred = float(node.prediction())
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            feat = names[split.featureIndex()]
            thr = float(split.threshold())
            left = walk(node.leftChild(), depth + 1)
            right = walk(node.rightChild(), depth + 1)
            out[nid] = (nid, depth, feat, thr, left, right, rows, pred)
        else:
            out[nid] = (nid, depth, None, None, None, None, rows, pred)
        return nid

    walk(model._java_obj.rootNode(), 0)
    return out


def price_decision_tree(spark: SparkSession, folder: str, depth: int = 4) -> DataFrame:
    """A depth-4 regression tree for price as a table of split rules."""
    fm = _vectors(feature_matrix(spark, folder))
    model = DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=depth, maxBins=64) \
        .fit(_training(fm))
    return spark.createDataFrame(tree_rules(model, FEATURES),
                                 "node_id int, depth int, feature string, threshold double, left_id int, "
                                 "right_id int, rows bigint, prediction double")


def within_fences(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Rows whose label lies inside the outlier fences of the training labels, bounds included."""
    lo, hi = _fences(train.select(F.col("label").alias("price")))
    return rows.where(F.col("label").between(lo, hi))


def in_few_partitions(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows`` in partitions of up to ``most`` rows, for growing trees.

    For every node that is split, each partition sums up all bins of all features, however few of the node's rows it has.
    Deep trees have about as many nodes as rows, so more partitions multiply the work instead of sharing it.
    """
    fewest = max(1, -(-rows.count() // most))
    if rows.rdd.getNumPartitions() <= fewest:
        return rows
    return rows.repartition(fewest).sortWithinPartitions("label", F.xxhash64("fv"))  # trees draw rows by their place


def fit_trees(train: DataFrame, trees: int, depth: int, min_leaf: int = 1, groups: int = 10) -> RandomForestRegressionModel:
    """Bootstrapped regression trees on all features.

    A forest's nodes are split by as many tasks as its rows have partitions, which are kept few.  So
    ``groups`` forests grow side by side, each with its share of the trees and a seed of its own, and become one.
    Node ids are kept with the rows and many nodes are split in one pass, since deep trees have very many.
    """
    shares = [trees // groups + (i < trees % groups) for i in range(groups)]
    seeds = np.random.default_rng(SEED).integers(1 << 40, size=groups).tolist()
    train = in_few_partitions(train.select("fv", "label")).persist()
    train.count()

    def grow(share: int, seed: int) -> RandomForestRegressionModel:
        return RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=share, maxDepth=depth, featureSubsetStrategy="all", bootstrap=True,
                                     subsamplingRate=1.0, minInstancesPerNode=min_leaf, maxBins=64, seed=seed, maxMemoryInMB=128, cacheNodeIds=True).fit(train)

    with ThreadPoolExecutor(groups) as pool:
        grown = list(pool.map(inheritable_thread_target(train.sparkSession)(grow), *zip(*((n, s) for n, s in zip(shares, seeds) if n))))
    train.unpersist()
    return one_forest(grown)


def one_forest(forests: list[RandomForestRegressionModel]) -> RandomForestRegressionModel:
    """A forest of all trees of ``forests``, which have the same features."""
    sc = SparkContext._active_spark_context
    models = sc._jvm.org.apache.spark.ml.regression
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    together = sc._gateway.new_array(models.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        together[i] = tree
    joined = RandomForestRegressionModel(models.RandomForestRegressionModel(forests[0].uid, together, forests[0].numFeatures))
    out = forests[0]._copyValues(joined, {forests[0].numTrees: len(trees)})
    out._transfer_params_to_java()  # a forest divides by this number of trees
    return out


def _predict(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("listing_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def price_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100 unpruned bootstrapped trees, grown on training rows inside the price fences; predictions for all test rows."""
    fm = _vectors(feature_matrix(spark, folder)).cache()
    return _predict(fit_trees(within_fences(_training(fm), _training(fm)), 100, 30), fm.where(F.col("split") == "test"))


def price_bagged_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of 200 bootstrapped depth-8 trees with at least 5 rows per leaf; test predictions.

    The leaf floor keeps a single extreme price from owning a leaf of every
    tree that draws it.
    """
    fm = _vectors(feature_matrix(spark, folder)).cache()
    return _predict(fit_trees(_training(fm), 200, 8, 5), fm.where(F.col("split") == "test"))


def tune_depth(train: DataFrame, folds: int = 5) -> tuple[list[float], int, object]:
    """Cross-validated R squared of trees of depth 1 to 14, the best depth (the smaller of equals) and the tree refitted with it."""
    tree = DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxBins=64)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(range(1, 15))).build()
    score = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2")
    found = CrossValidator(estimator=tree, estimatorParamMaps=grid, evaluator=score, numFolds=folds, seed=SEED, parallelism=8).fit(train)
    scores = [float(s) for s in found.avgMetrics]
    return scores, scores.index(max(scores)) + 1, found.bestModel


def price_depth_grid_search(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Tree depth 1 to 14 chosen by cross-validated R squared, on rows inside the training price fences."""
    fm = _vectors(feature_matrix(spark, folder)).cache()
    inside = within_fences(fm, _training(fm)).cache()
    scores, best, model = tune_depth(_training(inside), folds)
    test_r2 = metrics_of(_predict(model, inside.where(F.col("split") == "test"))).first()["r2"]
    return spark.createDataFrame([(d, s, d == best, test_r2 if d == best else None) for d, s in enumerate(scores, 1)],
                                 "max_depth int, mean_cv_r2 double, chosen boolean, test_r2 double")


# ---------------------------------------------------------------- room-type classifier

def room_type_random_search(spark: SparkSession, folder: str, draws: int = 20, folds: int = 10, seed: int = SEED) -> DataFrame:
    """Penalties of a linear support-vector classifier of room type, drawn at random and scored by cross-validation.

    Penalties come from an exponential distribution of scale one.  All draws,
    folds and classes are trained together.  Training rows without a room type take no part; test rows without one count as wrong.
    """
    rows = model_rows(spark, folder).withColumn("actual", F.col("room_type")).cache()
    fitted = fit_features(_training(rows))
    known = fitted["levels"]["room_type"]
    code = F.array_position(F.array(*map(F.lit, known)), F.col("actual")) - 1
    data = apply_features(rows, fitted, "actual").select(
        "split", F.slice("features", 2, len(FEATURES) - 1).alias("features"), F.coalesce(code, F.lit(-1)).cast("double").alias("label"),
        F.pmod(F.xxhash64(F.lit(seed), "listing_id"), F.lit(folds)).alias("fold")).persist()
    train = _training(data).where("label >= 0").drop("split")
    penalties = [float(p) for p in np.random.default_rng(seed).exponential(1.0, draws)]
    models = M.fit_margins(train, len(FEATURES) - 1, len(known), penalties, folds)
    accuracy = M.fold_accuracy(train, models)
    best = max(range(draws), key=lambda i: (accuracy.get(penalties[i], 0.0), -i))
    refit = np.flatnonzero((models.fold == M.ALL) & (models.penalty == penalties[best]))
    margins = F.array(*(sum((F.col("features")[i] * float(w) for i, w in enumerate(models.weights[:-1, j])), F.lit(float(models.weights[-1, j]))) for j in refit))
    right = F.array_position(margins, F.array_max(margins)) - 1 == F.col("label")
    test = data.where("split = 'test'").agg(F.avg(right.cast("double"))).first()[0]
    data.unpersist()
    rows.unpersist()
    return spark.createDataFrame([(i + 1, p, accuracy.get(p), i == best, test if i == best else None) for i, p in enumerate(penalties)],
                                 "draw int, reg_param double, mean_cv_accuracy double, chosen boolean, test_accuracy double")


def partition_per_core(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than there are cores: in every pass of an optimiser each partition reports to the Spark driver."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def room_type_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """One-against-rest linear SVMs predicting room type from the other features."""
    rows = model_rows(spark, folder).cache()
    fitted = fit_features(_training(rows))
    fm = apply_features(rows, fitted).join(rows.select("listing_id", "split", F.col("room_type").alias("actual"))
                                           .dropDuplicates(["listing_id"]), ["listing_id", "split"])
    labels = fitted["levels"]["room_type"]
    lab = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))])
    data = partition_per_core(fm.select("listing_id", "split", "actual", lab[F.col("actual")].alias("label"),
                                        array_to_vector(F.slice("features", 2, len(FEATURES) - 1)).alias("fv"))).cache()
    model = OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.01), featuresCol="fv", labelCol="label") \
        .fit(_training(data).where(F.col("label").isNotNull()))
    names = F.array(*[F.lit(v) for v in labels])
    pred = model.transform(data.where(F.col("split") == "test"))
    return pred.select("listing_id", "actual", names[F.col("prediction").cast("int")].alias("predicted"))


# ---------------------------------------------------------------- whole job

def listings_price_model_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Screen columns, split, prepare features on training rows, tune and fit four kinds of models, compare them on test rows.

    Under ``out`` are kept: the associated column ``pairs``, the ``train`` and ``test`` sets
    as delimited text, and the fitted models (the lasso's coefficients as the table ``lasso``).
    """
    out = out or scratch_path(spark, "price-model")
    place = lambda name: os.path.join(out, name)
    rows = model_rows(spark, folder).cache()
    ids = _training(rows).select("listing_id")
    kept = LS.columns_to_keep(LS.listings(spark, folder).join(ids, "listing_id", "left_semi"), place("pairs"), LS.NOMINAL, (*LS.ID_COLUMNS, "price"))
    used = [i for i, c in enumerate(FEATURES) if ("host_since" if c == "host_days" else c) in kept]
    fm = apply_features(rows, fit_features(_training(rows))).withColumn("features", F.array(*(F.col("features")[i] for i in used))).cache()
    train, test = within_fences(_training(fm), _training(fm)).cache(), fm.where(F.col("split") == "test")
    for name, rows_of in (("train", train), ("test", test)):
        write_export(rows_of.select("listing_id", *(F.col("features")[j].alias(FEATURES[i]) for j, i in enumerate(used)), F.col("label").alias("price")), place(name))

    alphas, _, best, lasso = choose_lasso(train, len(used))
    spark.createDataFrame([("penalty", alphas[best]), ("intercept", float(lasso.intercept)), *((FEATURES[i], float(w)) for i, w in zip(used, lasso.coef))],
                          "name string, value double").coalesce(1).write.parquet(place("lasso"))
    predicted = {"lasso": test.select(F.col("label").alias("actual"), L.predict_expr(lasso, [F.col("features")[j] for j in range(len(used))]).alias("predicted"))}
    vectors = _vectors(train).cache()
    for name, model in (("decision_tree", tune_depth(vectors)[2]), ("random_forest", fit_trees(vectors, 100, 30)), ("bagged_trees", fit_trees(vectors, 200, 8))):
        model.save(place(name))
        predicted[name] = _predict(model, _vectors(test))
    scores = [(name, *metrics_of(p).select("rmse", "mae", "r2").first()) for name, p in predicted.items()]
    least = min(s[1] for s in scores)
    return spark.createDataFrame([(*s, s[1] == least) for s in scores], "model string, test_rmse double, test_mae double, test_r2 double, best boolean")


def _fences(prices: DataFrame, k: float = 1.5) -> tuple[float, float]:
    from ..operators.quantiles import midpoint_fences

    r = midpoint_fences(prices, "price", k).first()
    return r["lower"], r["upper"]



# ---------------------------------------------------------------- photos with features

def fused_price_regression(spark: SparkSession, folder: str, reg: float = 1.0) -> DataFrame:
    """Regression of price on listing features followed by the scaled photo pixels.

    Its Huber loss grows linearly for large errors, so one extreme price cannot tilt hundreds of coefficients.
    """
    from pyspark.ml.regression import LinearRegression

    from . import photos as PH

    fm = feature_matrix(spark, folder)
    px = PH.scale_pixels(PH.well_formed(PH.photos(spark, folder))).select("listing_id", "pixels")
    data = fm.join(px, "listing_id").select(
        "listing_id", "split", "label", array_to_vector(F.concat("features", "pixels")).alias("fv")).cache()
    model = LinearRegression(featuresCol="fv", labelCol="label", loss="huber", regParam=reg, standardization=True).fit(_training(data))
    return model.transform(data.where(F.col("split") == "test")).select(
        "listing_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def unit_features(train: DataFrame) -> Column:
    """The features rescaled so that those of training rows span 0 to 1; constant ones become 0."""
    n = len(FEATURES)
    of = [F.col("features")[i] for i in range(n)]
    lowest, highest = train.agg(F.array(*map(F.min, of)), F.array(*map(F.max, of))).first()
    return F.array(*((x - lo) / (hi - lo) if hi > lo else F.lit(0.0) for x, lo, hi in zip(of, lowest, highest)))


def photo_price_mlp(spark: SparkSession, folder: str, epochs: int = 100, val_share: float = 0.15) -> DataFrame:
    """A 32-16-8-1 ReLU price network with early stopping; its loss history per epoch.

    Features are min-max scaled with training extremes (constant columns 0);
    about 15% of training listings, chosen by listing_id, form the validation
    set.  The target is standardised for training and the losses are reported
    in squared price units.
    """
    from ..operators import mlp

    fm = _training(feature_matrix(spark, folder))
    n = len(FEATURES)
    scaled = unit_features(fm)
    ext = fm.agg(F.avg("label").alias("mu"), F.stddev_pop("label").alias("sd")).first()
    sd = ext["sd"] or 1.0
    rows = fm.select(scaled.alias("x"), ((F.col("label") - F.lit(ext["mu"])) / F.lit(sd)).alias("y"),
                     (hash_unit(F.col("listing_id"), SEED + 1) < val_share).alias("val")).cache()
    _, history = mlp.train(rows, [n, 32, 16, 8, 1], epochs=epochs, lr=0.01, seed=SEED)
    scale = sd * sd
    return spark.createDataFrame([(e, t * scale, v * scale) for e, t, v in history],
                                 "epoch int, train_loss double, val_loss double")
