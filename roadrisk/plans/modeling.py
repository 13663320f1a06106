"""Label, train, score and quote jobs over the driver feature table.

The feature table is built once per call (points -> clean -> rollups ->
dimensions) and written; labels and preparation are fitted on train rows.
Training saves a bundle under the session's checkpoint folder, keyed by the
input folder and the configuration, so scoring jobs in the same deployment
reuse it instead of refitting.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import LabelConfig, ModelConfig, PricingConfig, PricingDefaults
from roadrisk.functions.columns import utc_stamp
from roadrisk.operators import actuarial as act_ops
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import encoding as enc
from roadrisk.operators import labels as lab
from roadrisk.operators import models as mdl
from roadrisk.operators import pricing as price_ops
from roadrisk.operators import scoring as score_ops
from roadrisk.operators import validation as valid_ops
from roadrisk.plans.features import build_driver_features, delivered_features
from roadrisk.plans.portfolio import DEFAULT_QUOTED_AT
from roadrisk.sources.sinks import write_and_reload, write_table
from roadrisk.sources.tables import SCHEMAS, Tables, path_exists, table_path
from roadrisk.session import ensure_checkpoint_dir, work_path

log = logging.getLogger(__name__)

LABEL_COLUMNS = ["user_id", "vehicle_id", "split"]


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_driver_features(spark, base_dir)


def _split_rows(spark: SparkSession, base_dir: str, lcfg: LabelConfig = LabelConfig()) -> DataFrame:
    feats = _features(spark, base_dir)
    return feats.join(lab.driver_split(feats, lcfg), "user_id").checkpoint()


def driver_split(spark: SparkSession, base_dir: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    return lab.driver_split(_features(spark, base_dir), cfg)


def guarded_threshold(spark: SparkSession, base_dir: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Guarded threshold over the train claims score."""
    scored = lab.claims_label(_split_rows(spark, base_dir, cfg), cfg)
    return lab.guarded_threshold(scored.filter(F.col("split") == "train"), "claims_score", cfg)


def claims_label(spark: SparkSession, base_dir: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    out = lab.claims_label(_split_rows(spark, base_dir, cfg), cfg)
    return out.select(*LABEL_COLUMNS, "claims_score", "label", "accepted")


def behavior_label(spark: SparkSession, base_dir: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    out = lab.behavior_label(_split_rows(spark, base_dir, cfg), cfg)
    return out.select(*LABEL_COLUMNS, "behavior_score", "label")


def label_cascade(spark: SparkSession, base_dir: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    out = lab.label_cascade(_split_rows(spark, base_dir, cfg), cfg)
    return out.select(*LABEL_COLUMNS, "label", "label_source", "threshold", "positive_share")


def composite_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab.composite_label(_features(spark, base_dir)).select("user_id", "vehicle_id", "composite",
                                                                  "label")


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.ordinal_encode(_features(spark, base_dir))


def _train_rows(spark: SparkSession, base_dir: str, cfg: ModelConfig) -> DataFrame:
    return _split_rows(spark, base_dir).filter(F.col("split") == "train")


def _text(cfg: ModelConfig) -> list[str]:
    return list(enc.TEXT_FEATURES) + (["gender"] if cfg.include_gender else [])


def one_hot(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    return enc.one_hot_book(_train_rows(spark, base_dir, cfg), _text(cfg), cfg.max_onehot_levels)


def _scaled_inputs(spark: SparkSession, base_dir: str, cfg: ModelConfig):
    rows = _split_rows(spark, base_dir)
    train = rows.filter(F.col("split") == "train")
    entries = enc.book_entries(enc.one_hot_book(train, _text(cfg), cfg.max_onehot_levels), _text(cfg))
    coded = enc.apply_one_hot(rows, entries)
    numeric = enc.numeric_features(rows.drop("split"), list(cfg.excluded_features))
    cols, names = enc.model_inputs(numeric, entries)
    scaler = enc.fit_scaler(coded.filter(F.col("split") == "train"), cols, names)
    return coded, scaler


def standardize(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    _, scaler = _scaled_inputs(spark, base_dir, cfg)
    return scaler.frame(spark)


def select_features(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    p = mdl.prepare(_features(spark, base_dir), cfg)
    names = list(p.scaler.display)
    chosen = enc.select_top(names, p.f_scores, cfg.max_features, cfg.select_features)
    return spark.createDataFrame([(n, i, float(p.f_scores[i]), bool(chosen[i])) for i, n in enumerate(names)],
                                 "feature string, position int, f_score double, selected boolean")


def split_hygiene(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_ops.split_hygiene(lab.label_cascade(_split_rows(spark, base_dir)))


def feature_psi(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    coded, scaler = _scaled_inputs(spark, base_dir, cfg)
    cols = [f"_f{i}" for i in range(len(scaler.features))]
    filled = coded.select("split", *[F.coalesce(F.col(f).cast("double"), F.lit(scaler.fill[i])).alias(cols[i])
                                     for i, f in enumerate(scaler.features)])
    psi = valid_ops.feature_psi(filled, cols)
    names = spark.createDataFrame(list(zip(cols, scaler.display)), "feature string, _name string")
    return psi.join(F.broadcast(names), "feature").select(F.col("_name").alias("feature"), "bins", "psi")


# ---------------------------------------------------------------- single fits

def _single_fit(spark: SparkSession, base_dir: str, name: str, cfg: ModelConfig) -> DataFrame:
    p = mdl.prepare(_features(spark, base_dir), cfg)
    model = mdl.fit_base(p.train, name, cfg)
    scored = mdl._prob(model, p.rows.select(*mdl.ID_COLUMNS, "features"), "probability")
    return scored.select("user_id", "vehicle_id", "split", "probability")


def train_logistic(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    return _single_fit(spark, base_dir, "logreg", cfg)


def train_forest(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    return _single_fit(spark, base_dir, "rf", cfg)


def train_boosted(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    if not cfg.include_boosted:
        return spark.createDataFrame([], "user_id string, vehicle_id string, split string, probability double")
    return _single_fit(spark, base_dir, "xgb", cfg)


def out_of_fold(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Out-of-fold calibrated probabilities per train row and model, from the training job."""
    path = train_bundle(spark, base_dir, cfg)
    return spark.read.parquet(f"{path}/oof").select("user_id", "vehicle_id", "model", "fold",
                                                     "oof_probability")


# -------------------------------------------------------------- training job

def _input_files(spark: SparkSession, base_dir: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of every file of the tables under a folder."""
    out = []
    for name in SCHEMAS:
        try:
            place = spark._jvm.org.apache.hadoop.fs.Path(table_path(spark, base_dir, name))
        except FileNotFoundError:
            continue
        found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True)
        while found.hasNext():
            x = found.next()
            out.append((x.getPath().toString(), x.getLen(), x.getModificationTime()))
    return sorted(out)


def _bundle_note(spark: SparkSession, base_dir: str, cfg: ModelConfig) -> str:
    """The file that names the newest complete bundle for these settings and input files."""
    return f"{bundle_path(spark, base_dir, cfg)}/newest.txt"


def bundle_path(spark: SparkSession, base_dir: str, cfg: ModelConfig) -> str:
    """Where the models for these settings and these very input files are kept."""
    key = hashlib.sha1(f"{_input_files(spark, base_dir)}|{cfg!r}".encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark)}/model_bundles/{key}"


def train_bundle(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig(),
                 path: str | None = None, features: DataFrame | None = None) -> str:
    """The model bundle for the current tables, trained unless a complete one exists.

    features: the feature table of these tables, if the caller has built it already.
    """
    if path is None:
        note = _bundle_note(spark, base_dir, cfg)
        path = mdl.read_text(spark, note) if path_exists(spark, note) else None
        if path is None or not mdl.bundle_exists(spark, path):
            path = _train_anew(spark, base_dir, cfg, features)
        return path
    return path if mdl.bundle_exists(spark, path) else _train(spark, base_dir, cfg, path, features)


def _train_anew(spark: SparkSession, base_dir: str, cfg: ModelConfig, features: DataFrame | None = None) -> str:
    """Train into a new folder, which scoring jobs over the same tables then use."""
    note = _bundle_note(spark, base_dir, cfg)
    path = _train(spark, base_dir, cfg, work_path(spark, "trained_models"), features)
    mdl.write_text(spark, note, path)
    return path


def _train(spark: SparkSession, base_dir: str, cfg: ModelConfig, path: str, features: DataFrame | None = None) -> str:
    """Train every model family and save the bundle; its metadata, written last, marks it complete."""
    features = _features(spark, base_dir) if features is None else features
    trained = mdl.train_models(mdl.prepare(features, cfg), cfg)
    write_table(trained.comparison.orderBy(F.col("roc_auc").desc_nulls_last()),
                f"{path}/model_comparison")
    oof = None
    for frame in trained.oof.values():
        oof = frame if oof is None else oof.unionByName(frame)
    write_table(oof.select("user_id", "vehicle_id", "model", "fold", "oof_probability"), f"{path}/oof")
    mdl.save_bundle(trained, path, cfg)
    return path


def train_risk_models(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Model comparison (test metrics at each model's tuned threshold), best model flagged.

    Trains on every call; scoring jobs over the same tables use the newest bundle.
    """
    path = _train_anew(spark, base_dir, cfg)
    return spark.read.parquet(f"{path}/model_comparison").select(
        "model", "roc_auc", "avg_precision", "f1", "accuracy", "brier", "log_loss", "tuned_threshold",
        "label_source", "is_best")


def feature_importance(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    bundle = mdl.load_bundle(spark, train_bundle(spark, base_dir, cfg))
    selected = bundle.prep["selected"]
    rows = []
    for name, model in bundle.models.items():
        imp = model.importances(len(selected))
        order = sorted(range(len(selected)), key=lambda i: (-imp[i], i))
        rank = {j: r + 1 for r, j in enumerate(order)}
        rows += [(name, f, float(imp[j]), rank[j], rank[j] <= 10) for j, f in enumerate(selected)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int, "
                                       "top10 boolean")


SCORE_COLUMNS = ["user_id", "vehicle_id", "split", "risk_prediction", "risk_probability", "risk_score",
                 "risk_category", "actual_risk", "pricing_tier"]


def score_drivers(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig(),
                  out_path: str | None = None) -> DataFrame:
    """Score every feature row with the best model; write scores and per-split agreement."""
    features = _features(spark, base_dir)
    bundle = mdl.load_bundle(spark, train_bundle(spark, base_dir, cfg, features=features))
    scores = bundle.score(mdl.label_rows(features))
    out_path = out_path or work_path(spark, "risk_scores")
    write_table(scores, f"{out_path}/scores")
    scores = spark.read.parquet(f"{out_path}/scores")
    write_table(scores.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("risk_prediction") == F.col("actual_risk")).cast("double")).alias("agreement")),
        f"{out_path}/agreement")
    return scores.select(*SCORE_COLUMNS)


def points_only_scores(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig(), out_path: str | None = None) -> DataFrame:
    """Train on and score the drivers of an insurer that delivers trip points and nothing else.

    Without claims, the label is the behaviour label. Writes the models and the score table.
    """
    features, skipped = delivered_features(spark, base_dir, only=("trip_points",))
    if features.isEmpty():
        raise ValueError("trip_points hold no driver with enough trips")
    log.warning("tables not delivered, trained without them: %s", ", ".join(skipped))
    trained = mdl.train_models(mdl.prepare(features, cfg), cfg)
    out_path = out_path or work_path(spark, "points_only")
    mdl.save_bundle(trained, f"{out_path}/bundle", cfg)
    scores = mdl.load_bundle(spark, f"{out_path}/bundle").score(trained.prepared.labelled, extra=["n_trips", "events_per_trip", "label_source"])
    scores = write_and_reload(spark, scores.withColumnRenamed("actual_risk", "label"), f"{out_path}/scores")
    return scores.select("user_id", "n_trips", "events_per_trip", "split", "label", "risk_probability", "risk_score", "risk_category")


def rescore_from_bundle(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig(),
                        path: str | None = None) -> DataFrame:
    """Load a saved bundle (no refit) and score the feature rows as the scoring job does."""
    features = _features(spark, base_dir)
    bundle = mdl.load_bundle(spark, path or train_bundle(spark, base_dir, cfg, features=features))
    return bundle.score(mdl.label_rows(features)).select(*SCORE_COLUMNS)


def score_and_quote(spark: SparkSession, base_dir: str, quoted_at: str = DEFAULT_QUOTED_AT,
                    cfg: ModelConfig = ModelConfig()) -> DataFrame:
    features = _features(spark, base_dir)
    bundle = mdl.load_bundle(spark, train_bundle(spark, base_dir, cfg, features=features))
    scored = bundle.score(mdl.label_rows(features), extra=PROFILE_COLUMNS)
    return quote_scored(scored, quoted_at)


PROFILE_COLUMNS = ["policy_id", "age", "years_licensed", "year", "coverage_level", "prior_claims_count",
                   "dui_flag", "annual_mileage_declared", "num_vehicles", "good_student"]


def quote_scored(scored: DataFrame, quoted_at: str, cfg: PricingConfig = PricingConfig(),
                 d: PricingDefaults = PricingDefaults()) -> DataFrame:
    inputs = scored.select(
        "user_id", "policy_id", "vehicle_id", "risk_category",
        F.coalesce("risk_score", F.lit(d.risk_score)).alias("risk_score"),
        F.coalesce("age", F.lit(d.age)).alias("age"),
        F.coalesce("years_licensed", F.lit(d.years_licensed)).cast("int").alias("years_licensed"),
        F.coalesce("year", F.lit(d.vehicle_year)).alias("vehicle_year"),
        F.coalesce(F.lower(F.trim("coverage_level")), F.lit(d.coverage_level)).alias("coverage_level"),
        F.coalesce("prior_claims_count", F.lit(d.prior_claims)).cast("int").alias("prior_claims"),
        F.coalesce(F.col("dui_flag") > 0, F.lit(d.dui_flag)).alias("dui_flag"),
        F.coalesce("annual_mileage_declared", F.lit(d.annual_mileage)).alias("annual_mileage"),
        F.coalesce("num_vehicles", F.lit(d.num_vehicles)).cast("int").alias("num_vehicles"),
        F.coalesce("good_student", F.lit(d.good_student)).alias("good_student"))
    quotes = price_ops.quote_premiums(inputs, cfg, keep=("risk_category",))
    return quotes.select(
        F.concat(F.lit("Q"), F.lit(utc_stamp(quoted_at)), F.lit("_"), "user_id", F.lit("_"),
                 F.coalesce("vehicle_id", F.lit(""))).alias("quote_id"),
        "user_id", "vehicle_id", "risk_score", F.col("risk_category").alias("risk_assessment"),
        "annual_premium", "monthly_premium", "pricing_tier", "behavioral_factor", "traditional_factor")


def severity_rows(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Model rows with their selected features and what their claims cost."""
    feats = _features(spark, base_dir)
    p = mdl.prepare(feats, cfg)
    claims = p.labelled.select("_row_id", "total_claims", "total_severity")
    return p.rows.join(claims, "_row_id")


def fit_severity(rows: DataFrame) -> LinearRegressionModel:
    """Linear model of log1p(cost per claim) on train claimant rows."""
    claimants = (rows.filter((F.col("total_claims") > 0) & (F.col("split") == "train"))
                 .withColumn("target", F.log1p(F.col("total_severity") / F.col("total_claims"))))
    return LinearRegression(featuresCol="features", labelCol="target", regParam=0.0).fit(claimants)


def _severity_path(spark: SparkSession, base_dir: str, cfg: ModelConfig) -> str:
    """Where the severity model for these settings and input files is kept."""
    return f"{bundle_path(spark, base_dir, cfg)}/severity"


def severity_model(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig(),
                   out_path: str | None = None) -> DataFrame:
    """Linear severity model on claimant rows (log1p of cost per claim); fit quality per split.

    The model is saved for the expected-loss job.
    """
    rows = severity_rows(spark, base_dir, cfg)
    model = fit_severity(rows)
    model.write().overwrite().save(out_path or _severity_path(spark, base_dir, cfg))
    rows = rows.filter(F.col("total_claims") > 0)
    pred = model.transform(rows).withColumns({
        "_pred": F.greatest(F.expm1("prediction"), F.lit(0.0)),
        "_actual": F.col("total_severity") / F.col("total_claims")})
    mean = pred.groupBy("split").agg(F.avg("_actual").alias("_mean"))
    j = pred.join(mean, "split")
    err = F.col("_pred") - F.col("_actual")
    return j.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum((F.col("_actual") - F.col("_mean")) ** 2))).alias("r2"),
        F.avg(F.when(F.col("_actual") > 0, F.abs(err) / F.col("_actual"))).alias("mape"))


def expected_loss_modelled(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Expected loss with learned severity: p x max(expm1(prediction), 0) per scored driver.

    A driver's severity is the mean prediction over its feature rows; drivers
    without feature rows keep the observed mean severity (or the fallback). Uses the
    model that the severity job saved for these tables, and fits one only without it.
    """
    t = Tables(spark, base_dir)
    rows, path = severity_rows(spark, base_dir, cfg), _severity_path(spark, base_dir, cfg)
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        fit_severity(rows).write().overwrite().save(path)
    model = LinearRegressionModel.load(path)
    per_driver = (model.transform(rows).groupBy("user_id")
                  .agg(F.avg(F.greatest(F.expm1("prediction"), F.lit(0.0))).alias("_sev"))
                  .withColumnRenamed("user_id", "driver_id"))
    scores = score_ops.latest_scores(score_ops.normalize_scores(t.score_feed))
    base = act_ops.expected_loss(scores, clean_ops.clean_labels(t.trip_labels))
    return (base.join(per_driver, "driver_id", "left")
            .select("driver_id", "p", F.coalesce("_sev", "severity").alias("severity"))
            .withColumn("expected_loss", F.col("p") * F.col("severity")))
