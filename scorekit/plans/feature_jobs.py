"""Feature preparation, screening and drift jobs over the sample table.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
tables as Parquet, and returns a DataFrame.  The analyses share one plan
shape: unpivot the whitelisted features, aggregate a value histogram with
conditional counts in a single scan, screen out features with invalid
text, then derive everything else from the (persisted) histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions import parsing
from scorekit.operators import analysis, broken_days, correlation, drift, histogram, history, prepare
from scorekit.plans import inputs
from scorekit.session import cut_lineage, materialize_small, persist, scratch_path

ANALYSIS_LABELS = (0, 1)


# -- preparation ----------------------------------------------------------

def whitelist_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each whitelist entry cleaned and flagged ok, duplicate, absent or
    not_feature against the sample table's columns."""
    wl = inputs.table(spark, folder, "feature_whitelist")
    return prepare.whitelist_status(wl, inputs.samples(spark, folder).columns)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The sample projected onto the whitelist.  Listed names that are no
    columns are written to an absent-features table and left out."""
    df = inputs.samples(spark, folder)
    names = prepare.clean_whitelist(inputs.whitelist(spark, folder))
    try:
        return prepare.select_features(df, names)
    except prepare.MissingColumnsError as error:
        spark.createDataFrame([(n,) for n in error.names], "feature_name string").write.parquet(scratch_path(spark, "absent-features"))
        return prepare.select_features(df, [n for n in names if n not in error.names])


def _feature_cells(spark, folder, value_of) -> DataFrame:
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    return prepare.long_values(df, ["order_id", "loaded_at"], feats, value_of)


TEXT_FEATURES = ("city_id", "end_city_id", "tips_price_fen", "driver_age",
                 "driver_complete_rate", "user_completed_rate2")
TEXT_INT_FEATURES = ("driver_age", "city_id", "end_city_id", "tips_price_fen")


def _text_cells(df: DataFrame, names, expr) -> DataFrame:
    names = [n for n in names if n in df.columns]
    wide = df.select("order_id", "loaded_at",
                     *[F.struct(F.col(n).alias("raw"), expr(n).alias("value")).alias(n)
                       for n in names])
    long = wide.unpivot(["order_id", "loaded_at"], names, "feature", "_c")
    return long.select("order_id", "loaded_at", "feature",
                       F.col("_c.raw").alias("raw"), F.col("_c.value").alias("value"))


def string_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Text features as doubles: null, empty or nan is -999.0, junk is null."""
    df = inputs.samples(spark, folder)
    return _text_cells(df, TEXT_FEATURES,
                       lambda n: parsing.string_to_double(n, parsing.TRAINING_MISSING, "null"))


def string_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Text features as integers: null, empty or nan is 0, other text null."""
    df = inputs.samples(spark, folder)
    return _text_cells(df, TEXT_INT_FEATURES,
                       lambda n: parsing.string_to_int(n, 0, "null"))


def cast_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every model feature as a finite double, -1.0 when absent or junk."""
    return _feature_cells(spark, folder, parsing.cast_with_default)


def remap_zero(spark: SparkSession, folder: str) -> DataFrame:
    """cast_with_default with exact zeros replaced by -0.1."""
    return _feature_cells(spark, folder, lambda n, s: F.expr(
        parsing.remap_zero_sql(parsing.cast_with_default_sql(n, s))))


def coerce_and_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every model feature as a double with -999.0 for anything missing."""
    st = inputs.settings(spark, folder)
    miss = st.boost.missing if st.boost.missing is not None else parsing.TRAINING_MISSING
    return _feature_cells(spark, folder, lambda n, s: parsing.coerce_and_fill(n, s, miss))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared features packed into an array in the table's column order;
    the names in that order are written to a feature-names table."""
    df = inputs.samples(spark, folder)
    names = prepare.features_in_table_order([n for _, n in inputs.whitelist(spark, folder)],
                                            df.columns)
    spark.createDataFrame([(i, n) for i, n in enumerate(names, 1)], "position int, feature_name string") \
        .write.parquet(scratch_path(spark, "feature-names"))
    prepared = prepare.coerce_and_fill(df, names)
    return prepare.assemble_features(prepared, names, ["order_id", "loaded_at", "dt", "label"])


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows inside the training date range, both ends included."""
    st = inputs.settings(spark, folder)
    return prepare.filter_date_range(inputs.samples(spark, folder),
                                     st.split.train_begin, st.split.train_end)


def filter_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a known vehicle class and an order type in 1..2."""
    return prepare.filter_valid_rows(inputs.samples(spark, folder))


def split_out_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rows tagged 'train' or 'test' by date, dirty days left out."""
    st = inputs.settings(spark, folder)
    out = prepare.split_out_of_time(inputs.samples(spark, folder), st.split)
    return out.select("order_id", "loaded_at", "dt", "label", "period")


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A 2,000-row smoke sample of the sample table."""
    return prepare.limit_rows(inputs.samples(spark, folder), 2000)


# -- screening --------------------------------------------------------------

def unpivot_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample row and feature, classed numeric, missing or invalid."""
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    return histogram.cells(df, feats, keep=["order_id", "loaded_at", "label"]).select(
        "order_id", "loaded_at", "label", "feature", "value", "state")


class SampleScreen:
    """The shared histogram of one sample table: labels, periods or both."""

    def __init__(self, df: DataFrame, features: list[str], counts: dict, parts: int = 10,
                 decimals: int = 3, psi_parts: int | None = None):
        self.features = features
        self.parts = parts
        self.psi_parts = psi_parts or parts
        self.decimals = decimals
        self.hist = cut_lineage(histogram.cell_histogram(df, features, counts))
        self.screen = materialize_small(histogram.screening(self.hist, features))
        self.kept = self.screen.filter("kept").select(F.col("feature_name").alias("feature"))

    def kept_hist(self) -> DataFrame:
        return self.hist.join(self.kept, "feature", "left_semi")

    def analysis(self) -> analysis.FeatureAnalysis:
        return analysis.FeatureAnalysis(self.kept_hist(), self.kept, ["feature"],
                                        self.parts, self.decimals)

    def drift(self) -> drift.DriftAnalysis:
        return drift.DriftAnalysis(self.kept_hist(), ["feature"], self.psi_parts, self.decimals)


def sample_screen(spark: SparkSession, folder: str, with_labels: bool = True,
                  with_split: bool = False) -> SampleScreen:
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    st = inputs.settings(spark, folder)
    counts = {"n_all": F.lit(True)}
    if with_labels:
        if "label" not in df.columns:
            raise ValueError("the sample table has no label column")
        counts.update(good=F.col("label") == 0, bad=F.col("label") == 1)
    if with_split:
        if "sample_split" not in df.columns:
            raise ValueError("the sample table has no sample_split column")
        counts.update(histogram.split_counts("sample_split"))
    return SampleScreen(df, feats, counts, st.ks_part, st.dec_pos, st.psi_part)


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("feature", "feature_name")


def screen_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric, missing and invalid cell counts per feature, and whether kept."""
    return sample_screen(spark, folder, with_labels=False).screen


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().profile())


def feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().quartiles())


def hit_miss_bad_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().hit_miss())


def equal_frequency_bins(spark: SparkSession, folder: str) -> DataFrame:
    vb = sample_screen(spark, folder).analysis().value_bins()
    return _named(vb.select("feature", "bin", "lower", "upper", "span"))


def bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    bc = sample_screen(spark, folder).analysis().bin_counts()
    return _named(bc.select("feature", "seq", "span", "order_num", "bad_num", "good_num",
                            "order_ratio", "overdue_ratio"))


def feature_ks(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().ks_iv().select("feature", "ks"))


def feature_woe(spark: SparkSession, folder: str) -> DataFrame:
    t = sample_screen(spark, folder).analysis().bin_table()
    return _named(t.select("feature", "seq", "woe"))


def feature_iv(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().ks_iv().select("feature", "iv"))


def feature_bin_report(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().bin_report())


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder).analysis().summary())


def psi_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Bin shares of each feature in both periods.  How many rows belong to
    neither is written to an other-flag-rows table."""
    screen = sample_screen(spark, folder, with_labels=False, with_split=True)
    spark.createDataFrame([(other_flag_rows(screen),)], "rows long").write.parquet(scratch_path(spark, "other-flag-rows"))
    b = screen.drift().bins()
    return _named(b.select("feature", "bin", "span", "base_num", "comp_num", "p", "q"))


def other_flag_rows(screen: SampleScreen) -> int:
    """Rows whose population flag is neither 0 nor 1 (left out of drift)."""
    first = screen.features[0]
    row = (screen.hist.filter(F.col("feature") == first)
           .agg(F.sum("other_flag").alias("n")).collect()[0])
    return int(row["n"] or 0)


def feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    return _named(sample_screen(spark, folder, with_labels=False, with_split=True).drift().psi())


def feature_screening_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: invalid cells, kept, KS, IV, coverage and PSI, from one
    histogram scan that counts labels and populations together."""
    scr = sample_screen(spark, folder, with_labels=True, with_split=True)
    summ = scr.analysis().summary().select(F.col("feature").alias("feature_name"),
                                           "ks", "iv", "coverage")
    psi = scr.drift().psi().select(F.col("feature").alias("feature_name"), "psi")
    base = scr.screen.select("feature_name", "invalid_cells", "kept")
    return (base.join(summ, "feature_name", "left").join(psi, "feature_name", "left")
            .select("feature_name", "invalid_cells", "kept", "ks", "iv", "coverage", "psi"))


def feature_ks_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """KS and IV of every kept feature within the train and test periods.

    One histogram grouped by (feature, period) serves both the screening,
    which spans the whole table (period null outside both), and the
    per-period analyses.
    """
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    st = inputs.settings(spark, folder)
    hist = cut_lineage(histogram.cell_histogram(
        df, feats, {"n_all": F.lit(True), "good": F.col("label") == 0,
                    "bad": F.col("label") == 1},
        by={"period": prepare.period_column(st.split)}))
    screen = materialize_small(histogram.screening(hist, feats))
    kept = screen.filter("kept").select(F.col("feature_name").alias("feature"))
    period_hist = hist.filter(F.col("period").isNotNull()).join(kept, "feature", "left_semi")
    groups = kept.withColumn("period", F.explode(F.array(F.lit("train"), F.lit("test"))))
    an = analysis.FeatureAnalysis(period_hist, groups, ["feature", "period"],
                                  st.ks_part, st.dec_pos)
    summ = an.summary()
    rows = an.stats().select("feature", "period", "rows")
    return (_named(rows.join(summ.select("feature", "period", "ks", "iv"),
                             ["feature", "period"], "left"))
            .select("feature_name", "period", "rows", "ks", "iv"))


def approx_feature_quartiles(spark: SparkSession, folder: str, rank_error: float = 1e-4) -> DataFrame:
    """Quartiles of each kept feature from an approximate quantile summary.

    One pass keeps a sketch per feature and screens the cells; values are never
    counted one by one.  The sketch's relative rank error is ten times tighter
    than ``rank_error``.
    """
    df = inputs.samples(spark, folder)
    feats = inputs.model_features(spark, folder, df)
    hit = F.when(F.col("label").isin(*ANALYSIS_LABELS) & (F.col("state") == parsing.NUMERIC), F.col("value"))
    found = histogram.cells(df, feats, keep=["label"]).groupBy("feature").agg(
        F.count_if(F.col("state") == parsing.INVALID).alias("invalid"), F.count(hit).alias("n"),
        F.percentile_approx(hit, [0.25, 0.5, 0.75], int(round(10 / rank_error))).alias("q"))
    out = spark.createDataFrame([(f,) for f in feats], "feature string").join(found, "feature", "left")
    return _named(out.filter("invalid IS NULL OR invalid = 0").select(
        "feature", *[F.when(F.col("n") >= 4, F.col("q")[i]).alias(name) for i, name in enumerate(("seg_25", "med", "seg_75"))]))


def feature_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of each kept feature per order day against the whole base period,
    to see when a feature started drifting."""
    screen = sample_screen(spark, folder, with_labels=False, with_split=True)
    names = [r["feature"] for r in screen.kept.collect()]
    days = inputs.samples(spark, folder).filter(F.col("sample_split").isin(0, 1) & F.col("dt").isNotNull())
    hist = cut_lineage(histogram.cell_histogram(days, names, {"n": F.lit(True)}, by={"dt": F.col("dt")}))
    return _named(screen.drift().psi_by(hist, "dt")).select("feature_name", "dt", "rows", "hit_ratio", "psi")


def find_broken_days(spark: SparkSession, folder: str) -> DataFrame:
    """Order days whose features or labels failed to load.  The days are also
    written as the setting that the split by date reads."""
    df = inputs.samples(spark, folder)
    found = materialize_small(broken_days.broken_days(df, inputs.model_features(spark, folder, df)))
    days = F.array_join(F.array_sort(F.collect_set(F.col("dt").cast("string"))), ",")
    (found.agg(days.alias("value")).select(F.lit("SPLIT").alias("section"), F.lit("dirty_days").alias("name"), "value")
     .write.parquet(scratch_path(spark, "broken-days")))
    return found


def add_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """The shipper's and the driver's last 30 days for every order, as known
    when the order's day began."""
    return history.add_history(inputs.samples(spark, folder))


# -- choosing features --------------------------------------------------------

def feature_correlation_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of kept features over the labelled rows, and
    which pairs are near-duplicates."""
    kept = [r["feature"] for r in sample_screen(spark, folder, with_labels=False).kept.collect()]
    return correlation.correlations(inputs.samples(spark, folder).filter(F.col("label").isin(*ANALYSIS_LABELS)), kept)


def choose_model_features(spark: SparkSession, folder: str, least_iv: float = 0.02, greatest_psi: float = 0.25) -> DataFrame:
    """Features for the next model, strongest first: valid, strong, stable and
    no near-duplicate of a stronger one.  Every feature has a status that says
    why it is in or out; the selected ones are written as a whitelist table."""
    table = sorted(feature_screening_table(spark, folder).collect(), key=lambda r: (-(r["iv"] or 0.0), r["feature_name"]))
    status = {r["feature_name"]: "invalid" if not r["kept"]
              else "weak" if r["iv"] is None or r["iv"] < least_iv
              else "unstable" if r["psi"] is None or r["psi"] > greatest_psi else None for r in table}
    ranked = [name for name, why in status.items() if why is None]
    labelled = inputs.samples(spark, folder).filter(F.col("label").isin(*ANALYSIS_LABELS))
    pairs = correlation.correlations(labelled, ranked).filter("near_duplicate").collect()
    twin = correlation.without_duplicates(ranked, {frozenset((r["feature_a"], r["feature_b"])) for r in pairs})
    position = {name: i for i, name in enumerate((n for n in ranked if twin[n] is None), 1)}
    spark.createDataFrame([(i, n) for n, i in position.items()], "position int, feature_name string") \
        .write.parquet(scratch_path(spark, "whitelist"))
    return spark.createDataFrame(
        [(n, status[n] or ("selected" if n in position else "duplicate"), position.get(n), twin.get(n), r["iv"], r["psi"])
         for r in table for n in [r["feature_name"]]],
        "feature_name string, status string, position int, duplicate_of string, iv double, psi double")
