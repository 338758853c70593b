import math

import duckdb
import pandas as pd
import pytest

from scorekit.plans import feature_jobs, model_jobs, reference_sql, score_jobs

JOBS = {
    "confusion_matrix": score_jobs.confusion_matrix,
    "roc_auc": score_jobs.roc_auc,
    "score_quantiles": score_jobs.score_quantiles,
    "feature_importance": model_jobs.feature_importance,
    "threshold_score": score_jobs.threshold_score,
    "filter_valid_rows": feature_jobs.filter_valid_rows,
    "split_out_of_time": feature_jobs.split_out_of_time,
    "score_buckets": score_jobs.score_buckets,
    "add_history_features": feature_jobs.add_history_features,
}
TABLES = ["order_samples", "scored_orders", "model_trees", "train_settings"]


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 9)
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()[:19]
    return v


def _norm(df: pd.DataFrame) -> list:
    return sorted((tuple(_value(v) for v in rec) for rec in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf01, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    want = con.execute(reference_sql.REFERENCE_SQL[name]).df()
    got_df = JOBS[name](spark, sf01)
    cols = [c for c in got_df.columns if c in want.columns]
    got = got_df.select(*cols).toPandas()
    assert list(want.columns) == got_df.columns or set(want.columns) <= set(got_df.columns)
    assert _norm(got[cols]) == _norm(want[cols])
