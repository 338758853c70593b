"""Feature drift kept current while sample rows arrive.

The base population's cuts are fixed up front (from the base rows, as in
the batch drift job).  The stream then only counts each population's rows
per feature and bin.  These are exact running totals held in Structured Streaming
state, so the PSI read from them after all rows have arrived equals the
batch PSI whatever the batch boundaries, and a restart from the checkpoint
neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorekit.functions import parsing
from scorekit.operators import drift
from scorekit.session import materialize_small

NO_VALUE = 0            # bin number of rows without a number in the feature
NO_BIN = -1             # and of numbers above a feature's only cut


def drift_counts(rows: DataFrame, cuts: dict[str, list[float]], flag: str = "sample_split") -> DataFrame:
    """Streaming-safe aggregation of arriving rows into ``(feature, bin, base, comp)``
    counts.  Every row counts once for each feature of ``cuts``."""
    def bin_sql(name: str, own: list[float]) -> str:
        """As ``binning.right_closed_bin``, but compiled: it runs for every cell."""
        inside = " ".join(f"WHEN {name} <= double('{c!r}') THEN {i}" for i, c in enumerate(own, 1))
        return f"CASE WHEN {name} IS NULL THEN {NO_VALUE} {inside} ELSE {NO_BIN if len(own) == 1 else len(own)} END AS {name}"

    names = [parsing.quote(f) for f in cuts]
    values = rows.filter(F.col(flag).isin(0, 1)).selectExpr(f"{parsing.quote(flag)} AS _split", *[
        f"({parsing.cell_state_sql(f, rows.schema)}).value AS {name}" for f, name in zip(cuts, names)])
    bins = values.selectExpr("_split", *map(bin_sql, names, cuts.values())).unpivot(["_split"], names, "feature", "bin")
    return bins.groupBy("feature", "bin").agg(F.count_if(F.col("_split") == 0).alias("base"), F.count_if(F.col("_split") == 1).alias("comp"))


def start(rows: DataFrame, features: list[str], cuts: DataFrame, out_path: str,
          checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Start the counting stream; every micro-batch replaces ``out_path``
    with the complete current counts."""
    fixed = {r["feature"]: r["cuts"] for r in cuts.collect()}       # at most as many numbers as features x parts
    counts = drift_counts(rows, {f: fixed[f] for f in features if f in fixed})

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def psi_from_counts(spark: SparkSession, out_path: str, cuts: DataFrame,
                    decimals: int = 3) -> DataFrame:
    """PSI and hit ratios per feature from the published counts."""
    c = spark.read.parquet(out_path)
    hits = F.col("bin") != NO_VALUE
    stats = c.groupBy("feature").agg(
        F.sum("base").alias("base_rows"), F.sum("comp").alias("comp_rows"),
        F.sum(F.when(hits, F.col("base")).otherwise(0)).alias("base_hits"),
        F.sum(F.when(hits, F.col("comp")).otherwise(0)).alias("comp_hits"))
    bins = c.filter(F.col("bin") > 0)
    # every base bin exists even when no comparison row reached it
    allbins = cuts.select("feature", F.explode(F.sequence(F.lit(1), F.size("cuts"))).alias("bin"))
    b = (allbins.join(bins, ["feature", "bin"], "left").join(stats, "feature")
         .select("feature", "bin",
                 F.try_divide(F.coalesce("base", F.lit(0)).cast("double"), F.col("base_hits")).alias("p"),
                 F.when(F.col("comp_hits") > 0, F.try_divide(
                     F.coalesce("comp", F.lit(0)).cast("double"), F.col("comp_hits"))).alias("q")))
    term = (F.when(F.col("q") == 0, F.lit(float("inf")))
            .otherwise((F.col("p") - F.col("q")) * F.log(F.try_divide(F.col("p"), F.col("q")))))
    per = b.groupBy("feature").agg(F.sum(term).alias("psi"))
    st = stats.filter((F.col("base_hits") > 0) & (F.col("base_rows") > 0) & (F.col("comp_rows") > 0))
    out = st.join(per, "feature", "left")
    psi = F.when(F.col("comp_hits") > 0, F.col("psi"))
    return out.select(
        F.col("feature").alias("feature_name"),
        F.when(F.abs(psi) == float("inf"), psi).otherwise(F.round(psi, decimals)).alias("psi"),
        F.round(F.try_divide(F.col("base_hits").cast("double"), F.col("base_rows")), decimals)
        .alias("sample1_hit_ratio"),
        F.round(F.try_divide(F.col("comp_hits").cast("double"), F.col("comp_rows")), decimals)
        .alias("sample2_hit_ratio"))


def base_cuts(analysis: drift.DriftAnalysis) -> DataFrame:
    """The fixed cuts of the base population, one row per feature."""
    return materialize_small(analysis.cuts())
