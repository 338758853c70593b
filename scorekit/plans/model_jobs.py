"""Training, scoring, evaluation and tuning jobs for boosted-tree models.

Every job takes ``(spark, folder)``.  Saved models are read from the
``model_trees`` node table; trained models are returned in the same layout.
Outputs that a job writes besides its result go to a fresh folder under the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions import parsing
from scorekit.operators import analysis, boosting, metrics, prepare, trees
from scorekit.plans import inputs
from scorekit.session import cut_lineage, scratch_path, shared_dir
from scorekit.settings import BoostSettings
from scorekit.sources import models as store

SAVED_MODEL = "risk_gbt_a"
LEAF_MODEL = "risk_gbt_b"


# -- saved models -------------------------------------------------------------

def saved_model(spark: SparkSession, folder: str, name: str = SAVED_MODEL,
                strict: bool = False) -> trees.TreeModel:
    """A model of the node table.  Scoring only needs every split to have
    both children; ``strict`` also requires a feature and a threshold."""
    model = trees.TreeModel.load(inputs.table(spark, folder, "model_trees"), name)
    model.validate(strict)
    return model


def predict_scores(spark: SparkSession, folder: str) -> DataFrame:
    """P(bad order) for every sample row from the saved model, beside its ids.
    The AUC over labelled rows is written to a prediction-auc table."""
    model = saved_model(spark, folder)
    s = inputs.samples(spark, folder).select("order_id", "loaded_at", "label",
                                              *model.used_features())
    scored = trees.score_column(s, model).select("order_id", "loaded_at", "label", "score")
    out = scratch_path(spark, "predictions")
    scored.write.parquet(out)
    scored = spark.read.schema(scored.schema).parquet(out)
    spark.createDataFrame([(model.name, scores_auc(scored))], "model_name string, auc double") \
        .write.parquet(scratch_path(spark, "prediction-auc"))
    return scored


def scores_auc(scored: DataFrame) -> float | None:
    """AUC of scored rows with label 0 or 1 (the figure a scoring run reports)."""
    rows = metrics.roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"]).collect()
    return rows[0]["auc"] if rows else None


def predict_tree_limit(spark: SparkSession, folder: str, limits=(1, 20, -1)) -> DataFrame:
    """Scores from the first k trees for each requested k, in one pass."""
    model = saved_model(spark, folder)
    s = inputs.samples(spark, folder).select("order_id", "loaded_at", *model.used_features())
    out = trees.tree_outputs(s, model, kind="value", output="_trees")
    structs = []
    for k in limits:
        n = None if k < 0 or k >= len(model.trees) else k
        structs.append(f"named_struct('tree_limit', {int(k)}, "
                       f"'score', 1.0 / (1.0 + exp(-{trees.margin_sql('_trees', n)})))")
    out = out.selectExpr("order_id", "loaded_at", f"inline(array({', '.join(structs)}))")
    return out.select("order_id", "loaded_at", F.col("tree_limit").cast("int"), "score")


def predict_leaf(spark: SparkSession, folder: str) -> DataFrame:
    """The leaf each sample row reaches in each tree of the second saved model."""
    model = saved_model(spark, folder, LEAF_MODEL)
    s = inputs.samples(spark, folder).select("order_id", "loaded_at", *model.used_features())
    return trees.leaves_long(s, model, ["order_id", "loaded_at"])


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three features that raised each order's score most."""
    model = saved_model(spark, folder, strict=True)
    s = inputs.samples(spark, folder).select("order_id", "loaded_at", *model.used_features())
    return trees.top_reasons(s, model, ["order_id", "loaded_at"])


def explain_score_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature moved the mean margin from the base to the
    comparison period.  The shifts add up to the whole move."""
    model = saved_model(spark, folder, strict=True)
    s = inputs.samples(spark, folder).filter(F.col("sample_split").isin(0, 1))
    means = trees.mean_contributions(s, model, {"base_mean": F.col("sample_split") == 0, "comp_mean": F.col("sample_split") == 1})
    return means.withColumn("shift", F.col("comp_mean") - F.col("base_mean"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split counts per model and feature, ranked ascending."""
    return trees.feature_importance(inputs.table(spark, folder, "model_trees"))


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Save every model of the node table with the ordered feature list, then
    load them back."""
    nodes = inputs.table(spark, folder, "model_trees")
    df = inputs.samples(spark, folder)
    feats = prepare.features_in_table_order([n for _, n in inputs.whitelist(spark, folder)],
                                            df.columns)
    names = [r["model_name"] for r in nodes.select("model_name").distinct().collect()]
    where = scratch_path(spark, "models")
    loaded = None
    for name in sorted(names):
        store.save_model(nodes, feats, where, name)
        part = store.load_nodes(spark, where, name)
        loaded = part if loaded is None else loaded.unionByName(part)
    return loaded


def load_and_score(spark: SparkSession, folder: str, model_store: str | None = None) -> DataFrame:
    """Load and validate the saved model, score the test period and publish
    the scores and feature weights.  Without a ``model_store`` the node table's
    model is saved to a new one first."""
    st = inputs.settings(spark, folder)
    if model_store is None:
        model_store = scratch_path(spark, "models")
        known = saved_model(spark, folder, strict=True)
        store.save_model(inputs.table(spark, folder, "model_trees"), known.used_features(), model_store, SAVED_MODEL)
    model = store.load_model(spark, model_store, SAVED_MODEL)
    s = prepare.split_out_of_time(inputs.samples(spark, folder), st.split)
    s = s.filter(F.col("period") == "test")
    scored = trees.score_column(s.select("order_id", "loaded_at", "label", *model.used_features()),
                                model).select("order_id", "loaded_at",
                                              F.lit(model.name).alias("model_name"),
                                              "label", "score")
    out = scratch_path(spark, "published")
    imp = trees.feature_importance(model.to_df(spark))
    imp.write.mode("overwrite").parquet(f"{out}/feature_weights")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train- and test-period AUC and KS of the saved model (each period's own
    rows), written beside its feature importances."""
    st = inputs.settings(spark, folder)
    model = saved_model(spark, folder)
    s = prepare.split_out_of_time(inputs.samples(spark, folder), st.split)
    s = s.filter(F.col("label").isin(0, 1))
    scored = trees.score_column(s.select("period", "label", *model.used_features()), model)
    report = period_report(scored)
    out = scratch_path(spark, "training-report")
    report.write.mode("overwrite").parquet(f"{out}/report")
    trees.feature_importance(model.to_df(spark)).write.mode("overwrite").parquet(f"{out}/importance")
    return spark.read.parquet(f"{out}/report")


def period_report(scored: DataFrame, key: str = "period") -> DataFrame:
    """rows, AUC and left-closed-bucket KS per period of scored rows."""
    ev = metrics.ScoreEvaluation(scored, [key])
    auc = ev.auc().select(key, "rows", "auc")
    return auc.join(ev.ks(), key, "left").select(key, "rows", "auc", "ks")


# -- training -------------------------------------------------------------------

def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Fold 0..4 of every sample row from the MD5 of '666:<order_id>'."""
    st = inputs.settings(spark, folder)
    s = inputs.samples(spark, folder)
    return s.select("order_id", "loaded_at",
                    fold_column("order_id", st.cv_seed, st.cv_num).alias("fold"))


def fold_column(key: str, seed: int, k: int):
    """First eight hex digits of md5('<seed>:<key>') modulo k."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % k).cast("int")


def kfold_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each row once per fold set: validation in its own fold, train elsewhere."""
    folds = assign_folds(spark, folder)
    st = inputs.settings(spark, folder)
    sets = F.explode(F.sequence(F.lit(0), F.lit(st.cv_num - 1)))
    return (folds.select("order_id", "loaded_at", "fold", sets.alias("fold_set"))
            .select(F.col("fold_set").cast("int"), "order_id", "loaded_at",
                    F.when(F.col("fold") == F.col("fold_set"), "validation")
                    .otherwise("train").alias("role")))


def training_rows(spark: SparkSession, folder: str, prepared: str = "fill") -> tuple[DataFrame, list[str]]:
    """Training-period rows with label 0/1 and the model features prepared
    ('fill': -999 for missing; 'default': -1 then zeros as -0.1)."""
    st = inputs.settings(spark, folder)
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    rows = prepare.split_out_of_time(df, st.split).filter(F.col("label").isin(0, 1))
    if prepared == "fill":
        missing = st.boost.missing if st.boost.missing is not None else parsing.TRAINING_MISSING
        rows = prepare.coerce_and_fill(rows, feats, missing)
    else:
        rows = prepare.remap_zero(prepare.cast_with_default(rows, feats), feats)
    rows = rows.withColumn("_key", F.xxhash64("order_id", "loaded_at"))
    return rows, feats


def train_settings(spark: SparkSession, folder: str) -> BoostSettings:
    return inputs.settings(spark, folder).boost


def train_model(rows: DataFrame, feats: list[str], settings: BoostSettings,
                name: str = "trained", missing: float | None = -999.0,
                cuts: dict[str, list[float]] | None = None) -> trees.TreeModel:
    data = rows.filter(F.col("period") == "train").withColumn("_fold", F.lit(0))
    b = boosting.Booster(data, feats, [boosting.ModelSpec(name, settings)], missing=missing,
                         max_bins=settings.max_bins, cuts=cuts)
    b.run()
    b.release()
    return b.model(0, name)


def boost_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the boosted model on the training period with the job's settings."""
    rows, feats = training_rows(spark, folder)
    s = train_settings(spark, folder)
    return train_model(rows, feats, s, "trained", s.missing).to_df(spark)


def refresh_model(spark: SparkSession, folder: str, registry: str | None = None, name: str = "trained") -> DataFrame:
    """Train a new model and put it into use if its AUC over the test period is
    higher than the current model's.

    The current model is the one in use in ``registry``; without a registry a
    new one starts with the saved model.  A replaced model stays there and
    ``restore_previous`` puts it back.
    """
    if registry is None:
        registry = scratch_path(spark, "registry")
        saved = saved_model(spark, folder, strict=True)
        store.publish(saved, saved.used_features(), spark, registry)
    current = store.current_model(spark, registry)
    if current.name == name:
        raise ValueError(f"the model in use is called {name} already; name the new one otherwise")
    rows, feats = training_rows(spark, folder)
    s = train_settings(spark, folder)
    new = train_model(rows, feats, s, name, s.missing)
    new.validate()
    test = prepare.split_out_of_time(inputs.samples(spark, folder), inputs.settings(spark, folder).split)
    test = test.filter((F.col("period") == "test") & F.col("label").isin(0, 1))
    scored = [trees.score_column(test.select("label", *m.used_features()), m).select(F.lit(m.name).alias("model_name"), "label", "score")
              for m in (current, new)]
    report = {r["model_name"]: r for r in period_report(cut_lineage(scored[0].unionByName(scored[1])), "model_name").collect()}
    auc = {m: report[m]["auc"] if m in report else None for m in (current.name, name)}
    better = None not in auc.values() and auc[name] > auc[current.name]
    if better:
        store.publish(new, feats, spark, registry)
    return spark.createDataFrame(
        [(m, report[m]["rows"] if m in report else 0, auc[m], report[m]["ks"] if m in report else None, better == (m == name)) for m in auc],
        "model_name string, rows long, auc double, ks double, chosen boolean")


def boost_early_stop(spark: SparkSession, folder: str, max_rounds: int = 200,
                     patience: int | None = None, chunk: int = 25) -> DataFrame:
    """Holdout AUC after every round, stopping 'patience' rounds past the best.

    The holdout is a fixed 20% of rows chosen by hashing the row key.
    Rounds are trained in chunks and the holdout AUC of every round of a
    chunk is computed in one job from the per-round margins.
    """
    rows, feats = training_rows(spark, folder)
    s = train_settings(spark, folder)
    patience = patience if patience is not None else s.early_stopping_rounds
    s = s.replace(num_round=max_rounds)
    hold_share = 1.0 - s.train_test_ratio
    data = (rows.filter(F.col("period") == "train")
            .withColumn("_fold", (F.pmod(F.xxhash64(F.lit(s.seed), "_key"), F.lit(10_000))
                                  < int(round(hold_share * 10_000))).cast("int")))
    b = boosting.Booster(data, feats, [boosting.ModelSpec("early", s, holdout_fold=1)],
                         missing=s.missing, max_bins=s.max_bins)
    aucs: list[float] = []
    best = 0
    while b.round < max_rounds:
        start = b.round
        b.refresh_margins()
        base = b.state
        b.run(until_round=min(max_rounds, start + chunk))
        aucs.extend(boosting_round_aucs(base, b, start))
        best, stop = stopping_round(aucs, patience)
        if stop < len(aucs) or stop - 1 - best >= patience:
            break
    best, stop = stopping_round(aucs, patience)
    out = [(i + 1, aucs[i], best + 1) for i in range(stop)]
    return spark.createDataFrame(out, "round int, holdout_auc double, best_round int")


def stopping_round(aucs: list[float | None], patience: int) -> tuple[int, int]:
    """(position of the best round, rounds run) when training stops at the
    first round ``patience`` past the best so far; later rounds don't count."""
    best = 0
    for i, auc in enumerate(aucs):
        if auc is not None and (aucs[best] is None or auc > aucs[best]):
            best = i
        if i - best >= patience:
            return best, i + 1
    return best, len(aucs)


def boosting_round_aucs(base: DataFrame, b: boosting.Booster, start: int) -> list[float]:
    """Holdout AUC after each round from ``start`` on, from the state at
    ``start`` and the trees grown since (one scoring pass, one AUC job)."""
    import numpy as np
    import pandas as pd
    grown, narrow, hold = b.trees[0][start:], b.narrow, b.specs[0].holdout_fold

    def rounds(batches):
        for block in (x for pdf in batches for x in boosting.Block.read(pdf, narrow)):
            held = block.fold == hold
            bins, margin, label = block.bins[:, held], block.margins[0, held], block.y[held].astype(np.int32)
            for r, tree in enumerate(grown):
                margin = margin + boosting.tree_values(bins, tree)
                yield pd.DataFrame({"round": np.int32(start + r + 1), "score": 1.0 / (1.0 + np.exp(-margin)), "label": label})

    per = base.mapInPandas(rounds, "round int, score double, label int")
    rows = {r["round"]: r["auc"] for r in metrics.roc_auc(per, ["round"]).collect()}
    return [rows.get(start + i + 1) for i in range(len(grown))]


def _ks_auc(long: DataFrame, keys: list[str]) -> DataFrame:
    """Unrounded feature-style KS (right-closed bins, ten parts) and AUC of
    the score per group."""
    hist = (long.groupBy(*keys, F.col("score").alias("value"))
            .agg(F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("long").alias("good"),
                 F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("bad"))
            .withColumn("state", F.lit(parsing.NUMERIC)))
    groups = long.select(*keys).distinct()
    ks = analysis.FeatureAnalysis(hist, groups, keys, 10, 3).ks_iv().select(*keys, "ks")
    auc = metrics.roc_auc(long, keys).select(*keys, "auc")
    return auc.join(ks, keys, "left")


def _cv_data(spark, folder):
    rows, feats = training_rows(spark, folder)
    st = inputs.settings(spark, folder)
    data = (rows.filter(F.col("period") == "train")
            .withColumn("_fold", fold_column("order_id", st.cv_seed, st.cv_num)))
    return data, feats, st


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation: every fold's model trains in the same
    passes; train and validation KS and AUC per fold, plus their means."""
    data, feats, st = _cv_data(spark, folder)
    s = st.boost
    specs = [boosting.ModelSpec(f"fold{k}", s, holdout_fold=k) for k in range(st.cv_num)]
    b = boosting.Booster(data, feats, specs, missing=s.missing, max_bins=s.max_bins)
    b.run()
    long = b.scores().withColumn("role", F.when(F.col("fold") == F.col("model"), "val").otherwise("train"))
    res = _ks_auc(long, ["model", "role"])
    per = (res.groupBy(F.col("model").alias("fold"))
           .agg(*[F.max(F.when(F.col("role") == r, F.col(m))).alias(f"{r}_{m}")
                  for r in ("train", "val") for m in ("ks", "auc")]))
    cols = ["train_ks", "val_ks", "train_auc", "val_auc"]
    per = per.select(F.col("fold").cast("int"), *cols)
    means = per.agg(*[F.avg(c).alias(c) for c in cols]).select(F.lit(None).cast("int").alias("fold"), *cols)
    return per.unionByName(means)


def grid_search(spark: SparkSession, folder: str, num_round: int | None = None) -> DataFrame:
    """Five-fold AUC of every (max_depth, eta) setting of the grid, all
    trained in the same passes; the best setting is refitted on all rows and
    saved.  ``num_round`` overrides the grid's round count."""
    data, feats, st = _cv_data(spark, folder)
    g = st.grid
    base = st.boost.replace(num_round=num_round or g.get("num_round", 100))
    folds = g.get("folds", st.cv_num)
    settings = [(d, e) for d in g.get("max_depth", [5, 6, 7]) for e in g.get("eta", [0.2, 0.3])]
    specs = [boosting.ModelSpec(f"d{d}_e{e}_f{k}", base.replace(max_depth=d, eta=e), holdout_fold=k)
             for d, e in settings for k in range(folds)]
    b = boosting.Booster(data, feats, specs, missing=base.missing, max_bins=base.max_bins)
    b.run()
    auc = metrics.roc_auc(b.scores().filter(F.col("fold") == F.col("model") % folds), ["model"]).collect()
    by_setting: dict[tuple, list] = {}
    for r in auc:
        k = int(r["model"])
        d, e = specs[k].settings.max_depth, specs[k].settings.eta
        by_setting.setdefault((d, e), []).append(r["auc"])
    rows = [(d, e, float(sum(v) / len(v)) if v and None not in v else None)
            for (d, e), v in sorted(by_setting.items())]
    best = max(rows, key=lambda t: (t[2] if t[2] is not None else -1.0, -t[0], -t[1]))
    out = [(d, e, m, (d, e) == (best[0], best[1])) for d, e, m in rows]
    b.release()
    model = train_model(data, feats, base.replace(max_depth=best[0], eta=best[1]), "grid_best", base.missing, b.cuts)
    store.save_model(model.to_df(spark), feats, scratch_path(spark, "models"), "grid_best")
    return spark.createDataFrame(out, "max_depth int, eta double, mean_auc double, is_best boolean")


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """A new model for each of the last weeks, trained on what was known when
    the week began, and its AUC and KS on the week itself.

    The weeks' training rows are nested, so all models train in the same
    passes: a row's fold is the first week that knows it.  Bins come from rows
    known to every week, so that later ones can't change an earlier model.
    """
    rows, feats = training_rows(spark, folder)
    st = inputs.settings(spark, folder)
    s, n = st.boost, st.cv_num
    weeks = [st.split.test_begin - dt.timedelta(7 * (n - 1 - k)) for k in range(n)]
    began = [F.lit(dt.datetime.combine(w, dt.time(), dt.timezone.utc)) for w in weeks]
    unknown = [F.when((F.col("dt") < F.lit(w)) & (F.col("loaded_at") < t), 0).otherwise(1) for w, t in zip(weeks, began)]
    rows = rows.withColumn("_fold", sum(unknown[1:], unknown[0]))
    known = rows.filter(F.col("_fold") < n)
    cuts = boosting.feature_cuts(known.filter("_fold = 0"), feats, s.missing, s.max_bins)
    specs = [boosting.ModelSpec(f"week{k}", s, folds=tuple(range(k + 1))) for k in range(n)]
    b = boosting.Booster(known, feats, specs, missing=s.missing, max_bins=s.max_bins, cuts=cuts)
    b.run()
    b.release()
    scored = None
    for k, w in enumerate(weeks):
        week = prepare.filter_date_range(rows, w, w + dt.timedelta(6)).withColumn("week_begin", F.lit(w))
        own = trees.score_column(week, b.model(k), feats, s.missing).select("week_begin", "label", "score")
        scored = own if scored is None else scored.unionByName(own)
    scored = cut_lineage(scored)
    sizes = {r["_fold"]: r["count"] for r in known.groupBy("_fold").count().collect()}
    out = spark.createDataFrame([(w, sum(sizes.get(j, 0) for j in range(k + 1))) for k, w in enumerate(weeks)], "week_begin date, train_rows long")
    return (out.join(scored.groupBy("week_begin").agg(F.count("*").alias("test_rows")), "week_begin", "left")
            .join(period_report(scored, "week_begin").drop("rows"), "week_begin", "left")
            .select("week_begin", "train_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "auc", "ks"))


def leaf_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on one-hot leaves of the trained boosted model,
    scoring the test period."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    rows, feats = training_rows(spark, folder)
    s = train_settings(spark, folder)
    model = train_model(rows, feats, s, "trained", s.missing)
    leaves = leaf_vectors(rows, model, feats, s.missing, ["order_id", "loaded_at", "label", "period"])
    lr = LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.01)
    fitted = lr.fit(leaves.filter(F.col("period") == "train").select(F.col("label").cast("double").alias("label"), "_x"))
    scored = fitted.transform(leaves.filter(F.col("period") == "test"))
    return scored.select("order_id", "loaded_at", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("score"))


def leaf_vectors(rows: DataFrame, model: trees.TreeModel, feats: list[str], missing: float | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and a sparse vector ``_x`` with a one for the leaf
    reached in each tree.

    Node numbers of a tree are positions in its part of the vector, so no pass
    has to find the categories.  The vectors are written once to the shared
    folder, since fitting reads them several times.
    """
    from pyspark.ml.linalg import VectorUDT

    width = 1 + max((node for tree in model.trees for node in tree), default=0)
    vector = F.expr(f"named_struct('type', 0Y, 'size', {width * len(model.trees)}, "
                    f"'indices', transform(_leaves, (node, t) -> CAST(node + t * {width} AS INT)), "
                    "'values', transform(_leaves, node -> 1.0D))")
    found = trees.tree_outputs(rows, model, feats, missing, "node", "_leaves").select(*keep, vector.alias("_x"))
    out = scratch_path(rows.sparkSession, "leaves")
    found.write.parquet(out)
    return rows.sparkSession.read.schema(found.select(*keep).schema.add("_x", VectorUDT())).parquet(out)


def out_of_time_workflow(spark: SparkSession, folder: str, num_round: int = 200,
                         max_depth: int = 8) -> DataFrame:
    """The experiment job: values cast with default -1 and zeros remapped,
    invalid vehicle classes and order types dropped, deep trees trained on
    the training period and the test period scored."""
    st = inputs.settings(spark, folder)
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    kept = prepare.filter_valid_rows(df)
    dims = ["order_vehicle_id", "create_hour", "order_type"]
    tagged = prepare.split_out_of_time(kept, st.split).filter(F.col("label").isin(0, 1))
    tagged = tagged.select("*", *[F.col(d).alias(f"_dim_{d}") for d in dims])
    prepared = prepare.remap_zero(prepare.cast_with_default(tagged, feats), feats)
    prepared = prepared.withColumn("_key", F.xxhash64("order_id", "loaded_at"))
    s = BoostSettings(num_round=num_round, max_depth=max_depth, eta=0.05, min_child_weight=10,
                      subsample=0.8, gamma=1.0, missing=None, seed=st.boost.seed)
    model = train_model(prepared, feats, s, "experiment", missing=None)
    test = prepared.filter(F.col("period") == "test")
    scored = trees.score_column(test, model, feats, missing=None)
    out = scored.select("order_id", "loaded_at", "label",
                        *[F.col(f"_dim_{d}").alias(d) for d in dims], "score")
    report = metrics.roc_auc(out, ["order_vehicle_id"])
    report.write.mode("overwrite").parquet(scratch_path(spark, "auc-by-vehicle"))
    return out


def train_workflow(spark: SparkSession, folder: str, checkpoints: str | None = None) -> DataFrame:
    """The main job: parse the raw exports (quarantining bad lines), prepare
    the whitelisted features found in them, train with checkpoints (resuming
    or starting afresh per the settings), save the model and its feature
    list, score both periods, write the scores and importances, and report
    AUC and KS per period.  ``checkpoints`` is the same folder from run to run,
    by default one under the shared checkpoint folder."""
    from scorekit.sources import tsv

    st = inputs.settings(spark, folder)
    s = st.boost
    lines = inputs.table(spark, folder, "sample_lines")
    out = scratch_path(spark, "train-workflow")
    rows = tsv.load_lines(lines, f"{out}/quarantine")
    feats = prepare.feature_list([n for _, n in inputs.whitelist(spark, folder)], rows.columns)
    rows = prepare.split_out_of_time(rows, st.split).filter(F.col("label").isin(0, 1))
    rows = prepare.coerce_and_fill(rows, feats, s.missing)
    rows = rows.withColumn("_key", F.xxhash64("path", "line_no"))
    data = rows.filter(F.col("period") == "train").withColumn("_fold", F.lit(0))
    b = boosting.Booster(data, feats, [boosting.ModelSpec("trained", s)], missing=s.missing,
                         max_bins=s.max_bins)
    run = boosting.CheckpointedRun(b, checkpoints or f"{shared_dir(spark)}/train-workflow-checkpoints", s.checkpoint_interval,
                                   fresh=s.checkpoint_initialization)
    model = run.run().model(0, "trained")
    store.save_model(model.to_df(spark), feats, f"{out}/models", "trained")
    scored = trees.score_column(rows, model, feats, missing=s.missing)
    for period in ("train", "test"):
        (scored.filter(F.col("period") == period)
         .select("order_id", "driver_id", "user_id", "label", "score")
         .write.mode("overwrite").parquet(f"{out}/scored_{period}"))
    trees.feature_importance(model.to_df(spark)).write.mode("overwrite").parquet(f"{out}/importance")
    period_report(scored).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
