"""Job settings held as (section, name, value) text rows.

The settings table is configuration, a few dozen rows, so it is read to the
driver once and turned into typed values.  A value may carry an inline
``# comment`` after white space, and may be quoted.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

_COMMENT = re.compile(r"\s+#.*$")


def clean_value(text: str) -> str:
    v = _COMMENT.sub("", text.strip()).strip()
    if len(v) >= 2 and v[0] == v[-1] and v[0] in "'\"":
        v = v[1:-1].strip()
    return v


def _bool(v: str) -> bool:
    return v.strip().lower() in ("1", "true", "yes", "on")


def _date(v: str) -> _dt.date:
    return _dt.date.fromisoformat(v.strip())


@dataclass(frozen=True)
class BoostSettings:
    """Boosted-tree settings; names follow the usual gradient-boosting ones."""
    num_round: int = 50
    max_depth: int = 3
    eta: float = 0.05
    reg_lambda: float = 1.0
    alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 90.0
    subsample: float = 0.8
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    scale_pos_weight: float = 1.0
    missing: float | None = -999.0
    train_test_ratio: float = 0.8
    early_stopping_rounds: int = 50
    checkpoint_interval: int = 20
    checkpoint_initialization: bool = True
    checkpoint_path: str | None = None
    max_bins: int = 32
    seed: int = 0

    def replace(self, **kw) -> "BoostSettings":
        d = dict(self.__dict__)
        d.update(kw)
        return BoostSettings(**d)


@dataclass(frozen=True)
class SplitSettings:
    train_begin: _dt.date
    train_end: _dt.date
    test_begin: _dt.date
    test_end: _dt.date
    dirty_days: tuple = ()


@dataclass(frozen=True)
class JobSettings:
    boost: BoostSettings
    split: SplitSettings | None
    ks_part: int = 10
    psi_part: int = 10
    dec_pos: int = 3
    cv_num: int = 5
    cv_seed: int = 666
    grid: dict = field(default_factory=dict)
    raw: dict = field(default_factory=dict)


_BOOST_NAMES = {
    "num_round": ("num_round", int), "max_depth": ("max_depth", int),
    "eta": ("eta", float), "lambda": ("reg_lambda", float),
    "alpha": ("alpha", float), "gamma": ("gamma", float),
    "min_child_weight": ("min_child_weight", float),
    "subsample": ("subsample", float),
    "colsample_bytree": ("colsample_bytree", float),
    "colsample_bylevel": ("colsample_bylevel", float),
    "scale_pos_weight": ("scale_pos_weight", float),
    "missing": ("missing", float),
    "trainTestRatio": ("train_test_ratio", float),
    "numEarlyStoppingRounds": ("early_stopping_rounds", int),
    "checkpointInterval": ("checkpoint_interval", int),
    "checkpointInitialization": ("checkpoint_initialization", _bool),
    "checkpoint_path": ("checkpoint_path", str),
}


def parse_settings(rows: list[tuple[str, str, str]]) -> JobSettings:
    raw: dict[str, dict[str, str]] = {}
    for section, name, value in rows:
        raw.setdefault(section.strip().upper(), {})[name.strip()] = clean_value(value)

    b = raw.get("BOOSTING", {})
    kw = {}
    for key, (attr, conv) in _BOOST_NAMES.items():
        if key in b and b[key] != "":
            kw[attr] = conv(b[key])
    boost = BoostSettings(**kw)

    s = raw.get("SPLIT", {})
    split = None
    if {"train_begin", "train_end", "test_begin", "test_end"} <= set(s):
        dirty = tuple(_date(d) for d in s.get("dirty_days", "").split(",") if d.strip())
        split = SplitSettings(_date(s["train_begin"]), _date(s["train_end"]),
                              _date(s["test_begin"]), _date(s["test_end"]), dirty)

    fa = raw.get("FEATURE_ANA", {})
    tr = raw.get("TRAIN", {})
    g = raw.get("GRID", {})
    grid = {}
    if g:
        grid = {
            "max_depth": [int(x) for x in g.get("max_depth", "").split(",") if x.strip()],
            "eta": [float(x) for x in g.get("eta", "").split(",") if x.strip()],
            "num_round": int(g.get("num_round", boost.num_round)),
            "folds": int(g.get("folds", tr.get("cv_num", 5))),
        }
    return JobSettings(
        boost=boost, split=split,
        ks_part=int(fa.get("ks_part", 10)), psi_part=int(fa.get("psi_part", 10)),
        dec_pos=int(fa.get("dec_pos", 3)),
        cv_num=int(tr.get("cv_num", 5)), cv_seed=int(tr.get("cv_seed", 666)),
        grid=grid, raw=raw)


def read_settings(settings_df: DataFrame) -> JobSettings:
    """Collect the (small) settings table and parse it."""
    rows = [(r["section"], r["name"], r["value"])
            for r in settings_df.select("section", "name", "value").collect()]
    return parse_settings(rows)
