"""Claim-risk classifiers on the driver feature table with Spark ML.

Preparation (split, labels, one-hot, scaling, selection) is fitted on train
rows. Each model family is fitted with balanced class weights and calibrated
by k-fold isotonic regression: per fold the base model is fitted on the other
folds and a monotone map on this fold; the calibrated probability is the mean
over folds. Thresholds are tuned on out-of-fold probabilities. Every driver gets its
place in all these folds once. The trees of all folds then grow in one pass for each
family; fits of the logistic regression are independent Spark jobs and run concurrently.

The fitted state (code book, scaler, selected features, fold models,
thresholds, metrics) is saved as a bundle and can score rows in a new session
without refitting.
"""

from __future__ import annotations

import json
import logging
import math
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import LabelConfig, ModelConfig
from roadrisk.functions.columns import round_even, score_category, score_tier
from roadrisk.operators import encoding as enc
from roadrisk.operators import evaluation as ev
from roadrisk.operators import labels as lab
from roadrisk.operators.boosting import BoostConfig, BoostedModel, fit_boosted
from roadrisk.operators.forests import Forest, ForestConfig, fit_forests
from roadrisk.sources.tables import path_exists

log = logging.getLogger(__name__)

MODEL_ORDER = ("logreg", "rf", "xgb")
ID_COLUMNS = ["_row_id", "user_id", "vehicle_id", "split", "label"]
_LOADERS = {"logreg": LogisticRegressionModel, "rf": RandomForestClassificationModel}
_TREES = {"rf": Forest, "xgb": BoostedModel}
#: Rows that each task of a fit with Spark ML holds at least, unless there are fewer.
ROWS_A_TASK = 1 << 17


# ----------------------------------------------------------------- preparation

@dataclass
class Prepared:
    """Model rows and the train-fitted preparation state."""
    rows: DataFrame            # ids, split, label cascade columns, standardized features, 'features'
    labelled: DataFrame        # feature table rows with split and label cascade columns
    entries: list              # one-hot code book entries (column, level, dummy)
    scaler: enc.Scaler
    f_scores: list
    selected: list
    label_source: str

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")


def label_rows(features: DataFrame, lcfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Feature rows with a stable row id, split and label cascade columns (checkpointed)."""
    split = lab.driver_split(features, lcfg)
    rows = features.join(split, "user_id").withColumn("_row_id", F.monotonically_increasing_id())
    rows = rows.checkpoint()
    return lab.label_cascade(rows, lcfg).checkpoint()


def prepare(features: DataFrame, cfg: ModelConfig = ModelConfig(),
            lcfg: LabelConfig = LabelConfig()) -> Prepared:
    labelled = label_rows(features, lcfg)
    train = labelled.filter(F.col("split") == "train")
    text = [c for c in (*enc.TEXT_FEATURES, *(["gender"] if cfg.include_gender else [])) if c in features.columns]
    entries = enc.book_entries(enc.one_hot_book(train, text, cfg.max_onehot_levels), text) if text else []
    coded = enc.apply_one_hot(labelled, entries) if entries else labelled
    numeric = enc.numeric_features(features, list(cfg.excluded_features))
    cols, names = enc.model_inputs(numeric, entries)
    scaler = enc.fit_scaler(coded.filter(F.col("split") == "train"), cols, names)
    std = scaler.transform(coded, keep=ID_COLUMNS + ["label_source", "threshold", "positive_share"])
    std = std.checkpoint()
    f_scores = enc.anova_f(std.filter(F.col("split") == "train"), cols)
    chosen = enc.select_top(cols, f_scores, cfg.max_features, cfg.select_features)
    selected = [n for n, c in zip(cols, chosen) if c]
    rows = VectorAssembler(inputCols=selected, outputCol="features").transform(std).checkpoint()
    source = labelled.select("label_source").first()["label_source"]
    return Prepared(rows, labelled, entries, scaler, f_scores, selected, source)


def featurize(features: DataFrame, entries, scaler: enc.Scaler, selected, keep) -> DataFrame:
    """Apply a fitted code book, scaler and selection to any feature rows."""
    coded = enc.apply_one_hot(features, entries) if entries else features
    std = scaler.transform(coded, keep=keep)
    return VectorAssembler(inputCols=list(selected), outputCol="features").transform(std)


# ------------------------------------------------------------------ estimators

def _with_weights(df: DataFrame) -> tuple[DataFrame, int]:
    """Balanced class weights n / (2 * n_class) over the rows being fitted, and n."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n1")).first()
    n, n1 = int(row["n"]), int(row["n1"])
    w1 = n / (2.0 * n1) if n1 else 1.0
    w0 = n / (2.0 * (n - n1)) if n - n1 else 1.0
    weight = F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0))
    return df.withColumn("weight", weight), n


def estimator(name: str, cfg: ModelConfig, n_rows: int):
    if name == "logreg":
        # An inverse penalty C on summed weighted loss is regParam = 1 / (C * sum of weights);
        # balanced weights sum to n.
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=1.0 / (cfg.lr_inverse_penalty * max(n_rows, 1)),
                                  elasticNetParam=0.0, standardization=False,
                                  maxIter=cfg.lr_max_iter, tol=1e-9, family="binomial")
    if name == "rf":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=cfg.rf_trees, maxDepth=cfg.rf_depth,
                                      minInstancesPerNode=cfg.rf_min_leaf, featureSubsetStrategy="sqrt",
                                      seed=cfg.seed)
    raise ValueError(f"unknown model {name!r}")


def _fit_trees(name: str, rows: DataFrame, parts: dict, cfg: ModelConfig, ids: tuple[str, ...] = ("user_id", "vehicle_id")) -> dict:
    """Trees of a family for each part of the rows, given as a condition. ids: the columns that tell rows apart.

    Nothing for forests of tables too large to send to the tasks; Spark ML fits these one by one.
    """
    keyed = rows.select("features", "label", F.xxhash64(*ids).alias("key"), *(c for c in rows.columns if c.startswith(FOLD)))
    if name == "rf":
        return fit_forests(keyed, parts, ForestConfig(cfg.rf_trees, cfg.rf_depth, cfg.rf_min_leaf, cfg.seed)) or {}
    config = BoostConfig(cfg.gbt_rounds, cfg.gbt_depth, cfg.gbt_step, cfg.gbt_subsample, cfg.gbt_feature_subsample, seed=cfg.seed)
    return fit_boosted(keyed, {part: (on, config) for part, on in parts.items()})


def fit_base(df: DataFrame, name: str, cfg: ModelConfig):
    grown = _fit_trees(name, df, {name: F.lit(True)}, cfg) if name in _TREES else {}
    if grown:
        return grown[name]
    return _fit_with_spark(df, name, cfg)


def _fit_with_spark(df: DataFrame, name: str, cfg: ModelConfig):
    weighted, n = _with_weights(df.select("features", "label"))
    # Each step of a fit is a job over all partitions, so small tables fit fastest in few.
    return estimator(name, cfg, n).fit(weighted.coalesce(math.ceil(max(n, 1) / ROWS_A_TASK)))


def _prob(model, df: DataFrame, tag: str) -> DataFrame:
    """Add column ``tag`` = probability of label 1 from a fitted classifier."""
    if isinstance(model, (BoostedModel, Forest)):
        return df.withColumn(tag, model.prediction("features"))
    m = model.copy()
    m.setProbabilityCol(f"_prob_{tag}").setRawPredictionCol(f"_raw_{tag}").setPredictionCol(f"_pred_{tag}")
    out = m.transform(df)
    return out.withColumn(tag, vector_to_array(F.col(f"_prob_{tag}"))[1]).drop(
        f"_prob_{tag}", f"_raw_{tag}", f"_pred_{tag}")


@dataclass(frozen=True)
class PlattMap:
    """Sigmoid calibration map q(s) = 1 / (1 + exp(a * s + b))."""
    a: float
    b: float

    def apply(self, s) -> F.Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.a) * s + F.lit(self.b)))


class IdentityMap:
    """No calibration: the base model's probability as is."""

    def apply(self, s) -> F.Column:
        return s


@dataclass
class Calibrated:
    """k (base model, isotonic map) pairs; the probability is their mean."""
    name: str
    pairs: list = field(default_factory=list)

    def predict(self, df: DataFrame, out: str = "probability") -> DataFrame:
        tags = []
        for i, (base, cal) in enumerate(self.pairs):
            s, c = f"_s{i}", f"_c{i}"
            df = _prob(base, df, s)
            if isinstance(cal, (PlattMap, IdentityMap)):
                df = df.withColumn(c, cal.apply(F.col(s))).drop(s)
            else:
                m = cal.copy()
                m.setFeaturesCol(s).setPredictionCol(c)
                df = m.transform(df).drop(s)
            tags.append(c)
        mean = sum((F.col(t) for t in tags[1:]), F.col(tags[0])) / F.lit(float(len(tags)))
        return df.withColumn(out, F.least(F.greatest(mean, F.lit(0.0)), F.lit(1.0))).drop(*tags)

    def save(self, path: str) -> None:
        for i, (base, cal) in enumerate(self.pairs):
            if isinstance(base, (BoostedModel, Forest)):
                write_text(SparkSession.getActiveSession(), f"{path}/fold_{i}/base/trees.json", base.to_json())
            else:
                base.write().overwrite().save(f"{path}/fold_{i}/base")
            if isinstance(cal, PlattMap):
                spark = SparkSession.getActiveSession()
                write_text(spark, f"{path}/fold_{i}/platt.json", json.dumps({"a": cal.a, "b": cal.b}))
            elif isinstance(cal, IdentityMap):
                write_text(SparkSession.getActiveSession(), f"{path}/fold_{i}/identity.json", "{}")
            else:
                cal.write().overwrite().save(f"{path}/fold_{i}/iso")

    @staticmethod
    def load(name: str, path: str, k: int, method: str = "isotonic") -> "Calibrated":
        spark = SparkSession.getActiveSession()
        pairs = []
        for i in range(k):
            place = f"{path}/fold_{i}/base"
            trees = f"{place}/trees.json"
            base = _TREES[name].from_json(read_text(spark, trees)) if name in _TREES and path_exists(spark, trees) else _LOADERS[name].load(place)
            if method == "sigmoid":
                d = json.loads(read_text(spark, f"{path}/fold_{i}/platt.json"))
                cal = PlattMap(d["a"], d["b"])
            elif method == "none":
                read_text(spark, f"{path}/fold_{i}/identity.json")
                cal = IdentityMap()
            else:
                cal = IsotonicRegressionModel.load(f"{path}/fold_{i}/iso")
            pairs.append((base, cal))
        return Calibrated(name, pairs)

    def importances(self, n_features: int) -> list[float]:
        """Mean over folds of tree impurity importances or absolute coefficients."""
        total = [0.0] * n_features
        for base, _ in self.pairs:
            vals = (base.coefficients.toArray() if isinstance(base, LogisticRegressionModel)
                    else base.importances if isinstance(base, (BoostedModel, Forest)) else base.featureImportances.toArray())
            for j in range(n_features):
                total[j] += abs(float(vals[j]))
        return [t / max(len(self.pairs), 1) for t in total]


#: Columns that hold a driver's folds: "_fold" for out-of-fold probabilities, "_fold_all" for the
#: calibration of the final models, and "_fold_<k>" for that of the models that never see fold k.
FOLD = "_fold"


def with_folds(train: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Train rows with the fold columns of their driver (checkpointed)."""
    drivers = train.select("user_id", "label")
    outer = lab.stratified_folds(drivers, cfg.folds, cfg.seed).select("user_id", F.col("fold").alias(FOLD)).checkpoint()
    parts = [(f"{FOLD}_all", drivers, cfg.calibration_folds, "cal")]
    parts += [(f"{FOLD}_{f}", drivers.join(outer.filter(F.col(FOLD) != f), "user_id"), cfg.inner_calibration_folds, f"cal{f}") for f in range(cfg.folds)]
    table = outer
    for name, part, k, salt in parts:
        table = table.join(lab.stratified_folds(part, k, cfg.seed, salt).select("user_id", F.col("fold").alias(name)), "user_id", "left")
    return train.join(table, "user_id").checkpoint()


def _calibration_columns(cfg: ModelConfig) -> dict[str, int]:
    """The number of folds in each column that models are calibrated by."""
    return {f"{FOLD}_all": cfg.calibration_folds} | {f"{FOLD}_{f}": cfg.inner_calibration_folds for f in range(cfg.folds)}


def _fit_fold(train: DataFrame, column: str, f: int, name: str, cfg: ModelConfig, base=None):
    """Fit on every fold of ``column`` but ``f``, unless ``base`` is that model, and calibrate on fold ``f``."""
    fit_part, cal_part = train.filter(F.col(column) != f), train.filter(F.col(column) == f)
    base = base or _fit_with_spark(fit_part, name, cfg)
    if not cfg.calibrate:
        return base, IdentityMap()
    scored = _prob(base, cal_part.select("features", "label"), "_s")
    py = scored.select(F.col("_s").alias("p"), F.col("label").alias("y"))
    if cfg.calibration == "sigmoid":
        return base, PlattMap(*ev.fit_sigmoid(py))
    return base, ev.fit_isotonic(py)


def fit_calibrated(train: DataFrame, cfg: ModelConfig, names: list[str], pool: ThreadPoolExecutor) -> dict[tuple[str, str], Calibrated]:
    """The calibrated model of each family and fold column of ``with_folds``."""
    columns = _calibration_columns(cfg)
    fits = [(name, column, f) for name in names for column, k in columns.items() for f in range(k)]
    # Families of trees grow side by side: one's last tasks leave cores that the other uses.
    # The first to be grown is calibrated while the other still grows.
    growing = {pool.submit(_fit_trees, name, train, {x: F.col(x[1]) != x[2] for x in fits if x[0] == name}, cfg): name for name in names if name in _TREES}
    waiting = {x: pool.submit(_fit_fold, train, x[1], x[2], x[0], cfg) for x in fits if x[0] not in _TREES}
    for trees in as_completed(growing):
        grown = trees.result()
        waiting |= {x: pool.submit(_fit_fold, train, x[1], x[2], x[0], cfg, grown.get(x)) for x in fits if x[0] == growing[trees]}
    return {(name, column): Calibrated(name, [waiting[name, column, f].result() for f in range(k)])
            for name in names for column, k in columns.items()}


def fit_claim_model(train: DataFrame, cfg: ModelConfig, name: str) -> Calibrated:
    """Boosted trees for rare claims, split by driver, with one isotonic map for all folds.

    train: user_id, label, features and ``name``, which tells rows apart. Each fold's trees
    judge the drivers that they never saw; the map is fitted to all these judgements, as a
    single fold may hold no claim. If all labels are equal, every probability is that label.
    """
    folds = lab.stratified_folds(train.select("user_id", "label"), cfg.calibration_folds, cfg.seed, "cal")
    rows = train.join(folds.select("user_id", F.col("fold").alias(FOLD)), "user_id").checkpoint()
    if rows.isEmpty():
        raise ValueError("no rows to learn claims from")
    bases = _fit_trees("xgb", rows, {f: F.col(FOLD) != f for f in range(cfg.calibration_folds)}, cfg, (name,))
    judged = None
    for f, base in bases.items():
        part = _prob(base, rows.filter(F.col(FOLD) == f).select("features", "label"), "p").select("p", F.col("label").alias("y"))
        judged = part if judged is None else judged.unionByName(part)
    shared = ev.fit_isotonic(judged)
    return Calibrated("xgb", [(base, shared) for base in bases.values()])


def out_of_fold(train: DataFrame, models: dict[tuple[str, str], Calibrated], name: str, cfg: ModelConfig) -> DataFrame:
    """Calibrated probability of each train row from the model that never saw its driver's fold."""
    out = None
    for f in range(cfg.folds):
        held = train.filter(F.col(FOLD) == f)
        part = models[name, f"{FOLD}_{f}"].predict(held, "oof_probability").select(
            "_row_id", "user_id", "vehicle_id", "label", F.col(FOLD).alias("fold"), "oof_probability")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("model", F.lit(name)).checkpoint()


THRESHOLDS = {"f1": ev.threshold_f1, "youden": ev.threshold_youden, "cost": ev.threshold_cost}


def tuned_threshold(oof: DataFrame, objective: str = "f1") -> float:
    sd = oof.select(F.col("_row_id").alias("driver_id"), F.col("oof_probability").alias("p"),
                    F.col("label").alias("y"))
    return float(THRESHOLDS[objective](sd).first()["threshold"])


def test_metrics(model: Calibrated, test: DataFrame, threshold: float) -> DataFrame:
    scored = model.predict(test, "p").select(F.col("_row_id").alias("driver_id"), "p",
                                             F.col("label").alias("y"))
    return ev.classification_metrics(scored.checkpoint(), threshold)


# ---------------------------------------------------------------- training job

@dataclass
class Trained:
    prepared: Prepared
    models: dict
    thresholds: dict
    comparison: DataFrame
    best: str
    oof: dict


def model_names(cfg: ModelConfig) -> list[str]:
    return [m for m in MODEL_ORDER if m != "xgb" or cfg.include_boosted]


def train_models(prepared: Prepared, cfg: ModelConfig = ModelConfig()) -> Trained:
    spark = prepared.rows.sparkSession
    train = with_folds(prepared.train.select(*ID_COLUMNS, "features"), cfg)
    test = prepared.rows.filter(F.col("split") == "test").select(*ID_COLUMNS, "features").checkpoint()
    names = model_names(cfg)

    def judge(name: str) -> tuple[DataFrame, float, tuple]:
        oof = out_of_fold(train, fitted, name, cfg)
        threshold = tuned_threshold(oof, cfg.objective)
        m = test_metrics(models[name], test, threshold).first()
        log.info("model %s: test auc=%s threshold=%.4f", name, m["roc_auc"], threshold)
        return oof, threshold, (name, m["roc_auc"], m["average_precision"], m["f1"], m["accuracy"], m["brier"], m["log_loss"], threshold)

    with ThreadPoolExecutor(max_workers=max(1, cfg.parallelism)) as pool:
        fitted = fit_calibrated(train, cfg, names, pool)
        models = {name: fitted[name, f"{FOLD}_all"] for name in names}
        judged = dict(zip(names, pool.map(judge, names), strict=True))
    oofs, thresholds = ({name: x[k] for name, x in judged.items()} for k in (0, 1))
    metric_rows = [x[2] for x in judged.values()]
    best = None
    for row in metric_rows:
        if row[1] is not None and (best is None or row[1] > best[1]):
            best = row
    best_name = best[0] if best is not None else metric_rows[0][0]
    comparison = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], prepared.label_source, r[0] == best_name)
         for r in metric_rows],
        "model string, roc_auc double, avg_precision double, f1 double, accuracy double, brier double, "
        "log_loss double, tuned_threshold double, label_source string, is_best boolean")
    return Trained(prepared, models, thresholds, comparison, best_name, oofs)


# --------------------------------------------------------------------- scoring

def score_rows(scored: DataFrame, threshold: float, extra: list[str] | None = None) -> DataFrame:
    """Probability -> prediction, 0-100 score, category and pricing tier."""
    p = F.col("risk_probability")
    return scored.select(*(extra or []),
        "user_id", "vehicle_id", "split",
        F.when(p >= F.lit(threshold), 1).otherwise(0).alias("risk_prediction"),
        "risk_probability",
        round_even(F.lit(100.0) * p, 2).alias("risk_score"),
        score_category(F.lit(100.0) * p).alias("risk_category"),
        F.col("label").cast("int").alias("actual_risk"),
        score_tier(round_even(F.lit(100.0) * p, 2)).alias("pricing_tier"))


# ---------------------------------------------------------------------- bundle

BUNDLE_PARTS = ("metadata.json", "prep.json")


def save_bundle(trained: Trained, path: str, cfg: ModelConfig) -> None:
    p = trained.prepared
    for name, model in trained.models.items():
        model.save(f"{path}/models/{name}")
    meta = {"best_model": trained.best, "thresholds": trained.thresholds,
            "models": list(trained.models), "folds": cfg.calibration_folds,
            "calibration": cfg.calibration if cfg.calibrate else "none",
            "label_source": p.label_source,
            "metrics": [r.asDict() for r in trained.comparison.collect()]}
    prep = {"entries": [list(e) for e in p.entries], "scaler": p.scaler.to_json(),
            "selected": p.selected, "f_scores": p.f_scores}
    write_text(trained.prepared.rows.sparkSession, f"{path}/prep.json", json.dumps(prep))
    write_text(trained.prepared.rows.sparkSession, f"{path}/metadata.json", json.dumps(meta))


def _fs(spark: SparkSession, path: str):
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp, jp.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    jp, fs = _fs(spark, path)
    out = fs.create(jp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jp, fs = _fs(spark, path)
    if not fs.exists(jp):
        raise FileNotFoundError(path)
    stream = fs.open(jp)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def bundle_exists(spark: SparkSession, path: str) -> bool:
    jp, fs = _fs(spark, f"{path}/metadata.json")
    return fs.exists(jp)


@dataclass
class Bundle:
    meta: dict
    prep: dict
    models: dict

    @property
    def best(self) -> str:
        return self.meta["best_model"]

    def featurize(self, features: DataFrame, keep) -> DataFrame:
        entries = [tuple(e) for e in self.prep["entries"]]
        return featurize(features, entries, enc.Scaler.from_json(self.prep["scaler"]),
                         self.prep["selected"], keep)

    def score(self, labelled: DataFrame, model: str | None = None,
              extra: list[str] | None = None) -> DataFrame:
        """Score labelled feature rows; ``extra`` columns are carried through."""
        name = model or self.best
        extra = list(extra or [])
        # Raw copies of extra columns, so standardized features of the same name do not clash.
        carried = labelled.withColumns({f"_keep_{c}": F.col(c) for c in extra})
        rows = self.featurize(carried, keep=["user_id", "vehicle_id", "split", "label"]
                              + [f"_keep_{c}" for c in extra])
        scored = self.models[name].predict(rows, "risk_probability")
        out = score_rows(scored, float(self.meta["thresholds"][name]), [f"_keep_{c}" for c in extra])
        return out.withColumnsRenamed({f"_keep_{c}": c for c in extra})


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load every part of a saved bundle; a missing part is an error."""
    missing = [part for part in BUNDLE_PARTS
               if not _fs(spark, f"{path}/{part}")[1].exists(_fs(spark, f"{path}/{part}")[0])]
    if missing:
        raise FileNotFoundError(f"incomplete model bundle at {path}: missing {missing}")
    meta = json.loads(read_text(spark, f"{path}/metadata.json"))
    prep = json.loads(read_text(spark, f"{path}/prep.json"))
    models = {}
    method = meta.get("calibration", "isotonic")
    cal_part = {"sigmoid": "platt.json", "none": "identity.json"}.get(method, "iso")
    for name in meta["models"]:
        for i in range(meta["folds"]):
            for part in ("base", cal_part):
                if not _fs(spark, f"{path}/models/{name}/fold_{i}/{part}")[1].exists(
                        _fs(spark, f"{path}/models/{name}/fold_{i}/{part}")[0]):
                    raise FileNotFoundError(f"incomplete model bundle at {path}: {name} fold {i} {part}")
        models[name] = Calibrated.load(name, f"{path}/models/{name}", meta["folds"], method)
    return Bundle(meta, prep, models)
