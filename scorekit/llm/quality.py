"""Text quality by a sparse ensemble of rules over text statistics.

Small boosted trees propose rules (the conjunction of tests on the way to a
node); an L1-penalised logistic regression keeps the few that matter.  The
result is one Spark column expression, so documents are scored in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import id_remainder, table

SAMPLE_ROWS = 20_000
TREES, DEPTH = 24, 3

# over p, the parts of a text: its characters, letters and words
STATISTICS = {
    "log_chars": "ln(1 + p.n)",
    "upper_share": "length(regexp_replace(p.t, '[^\\\\p{Lu}]+', '')) / greatest(p.n, 1)",
    "letter_share": "p.letters / greatest(p.n, 1)",
    "digit_share": "length(regexp_replace(p.t, '[^0-9]+', '')) / greatest(p.n, 1)",
    "mark_share": "length(regexp_replace(p.t, '[\\\\p{L}0-9\\\\s.,]+', '')) / greatest(p.n, 1)",
    "word_length": "p.letters / greatest(size(p.w), 1)",
    "distinct_words": "size(array_distinct(p.w)) / greatest(size(p.w), 1)",
    "distinct_by_size": "size(array_distinct(p.w)) / sqrt(greatest(size(p.w), 1))",
}
# Each lambda names a value once, so however often it is used, and wherever
# Spark moves the expression, a text is read once for each of its statistics.
_STATS = """transform(transform(array(coalesce(text, '')),
 t -> struct(t, length(t) as n, length(regexp_replace(t, '[^\\\\p{L}]+', '')) as letters, split(t, '[ \\n]+') as w)),
 p -> struct(""" + ", ".join(f"double({e}) as {k}" for k, e in STATISTICS.items()) + "))"


def statistics() -> Column:
    """Statistics of column ``text`` as a struct of doubles; null is empty."""
    return F.expr(f"{_STATS}[0]")


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, above, threshold) test does."""
    tests: tuple[tuple[str, bool, float], ...]

    def holds(self, data: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(data.values()))), bool)
        for name, above, threshold in self.tests:
            out &= (data[name] > threshold) == above
        return out

    def sql(self) -> str:
        return " and ".join(f"stats.{n} {'>' if above else '<='} {t!r}D" for n, above, t in self.tests)


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def column(self) -> Column:
        """Probability that column ``text`` is of good quality."""
        terms = [f"if({r.sql()}, {w!r}D, 0D)" for r, w in self.rules]
        return F.expr(f"transform({_STATS}, stats -> 1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])}))))[0]")


def _tree_rules(data: dict[str, np.ndarray], residual: np.ndarray, rows: np.ndarray, value: np.ndarray, depth: int, tests: tuple) -> list[Rule]:
    """Grow one regression tree on ``residual``, add its leaf means to
    ``value``, and return a rule for each of its nodes."""
    own = [Rule(tests)] if tests else []
    best = None
    if depth and len(rows) >= 20:
        y, total = residual[rows], residual[rows].sum()
        for name, column in data.items():
            x = column[rows]
            for cut in np.unique(np.quantile(x, np.linspace(0.02, 0.98, 25))):
                left = x <= cut
                n = int(left.sum())
                if min(n, len(x) - n) < 8:
                    continue
                s = y[left].sum()
                gain = s * s / n + (total - s) ** 2 / (len(x) - n)
                if best is None or gain > best[0] + 1e-12:
                    best = gain, name, float(cut), left
    if best is None or best[0] <= residual[rows].sum() ** 2 / len(rows) + 1e-9:
        value[rows] += residual[rows].mean()
        return own
    _, name, cut, left = best
    for side, above in ((left, False), (~left, True)):
        same = {(n, a): t for n, a, t in tests}
        kept = same.get((name, above))
        merged = dict(same) | {(name, above): cut if kept is None else (max if above else min)(kept, cut)}
        own += _tree_rules(data, residual, rows[side], value, depth - 1, tuple((n, a, t) for (n, a), t in merged.items()))
    return own


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal steps."""
    n, m = x.shape
    w, b = np.zeros(m), float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    rate = 4 * n / (np.linalg.norm(np.column_stack([x, np.ones(n)]), 2) ** 2 + 1e-9)
    v, c, t = w.copy(), b, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ v + c, -30, 30))) - y
        step = v - rate * (x.T @ error) / n
        w_new, b_new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0), c - rate * error.mean()
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, c = w_new + (t - 1) / t_new * (w_new - w), b_new + (t - 1) / t_new * (b_new - b)
        w, b, t = w_new, b_new, t_new
    return b, w


def fit_rules(data: dict[str, np.ndarray], y: np.ndarray, penalties=(0.01, 0.003, 0.001), seed: int = 3) -> RuleModel:
    """Rules from boosted trees on random halves of the rows; the penalty is
    the one with the least loss on a fifth left out.  With one class only (or
    no rows) the model is a constant."""
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(0.0 if len(y) == 0 else float(6 * y[0] - 3), ())
    rng = np.random.default_rng(seed)
    margin, rules = np.zeros(len(y)), []
    for _ in range(TREES):
        residual, value = y - 1 / (1 + np.exp(-margin)), np.zeros(len(y))
        rows = np.flatnonzero(rng.random(len(y)) < 0.5)
        found = _tree_rules(data, residual, rows, value, DEPTH, ())
        rules += found
        margin += 2 * _apply(found, data, residual)
    rules = list(dict.fromkeys(rules))
    x = np.column_stack([r.holds(data) for r in rules]).astype(float) if rules else np.zeros((len(y), 0))
    held = rng.random(len(y)) < 0.2
    losses = []
    for penalty in penalties:
        b, w = _lasso(x[~held], y[~held], penalty)
        p = 1 / (1 + np.exp(-np.clip(x[held] @ w + b, -30, 30)))
        losses.append(-(np.log(np.where(y[held] > 0, p, 1 - p) + 1e-9)).mean() if held.any() else 0.0)
    b, w = _lasso(x, y, penalties[int(np.argmin(losses))])
    return RuleModel(float(b), tuple((r, float(k)) for r, k in zip(rules, w) if abs(k) > 1e-6))


def _apply(rules: list[Rule], data: dict[str, np.ndarray], residual: np.ndarray) -> np.ndarray:
    """Mean residual of the deepest of a tree's rules that holds, for all rows."""
    out = np.zeros(len(residual))
    for r in rules:         # parents come before their children
        held = r.holds(data)
        if held.any():
            out[held] = residual[held].mean()
    return out


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on about ``sample_rows`` of the labelled documents, drawn by a hash
    of their id.  Rows without a label or an id are not used."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).filter(
        "doc_id is not null and quality in (0, 1)").distinct()
    share = min(1.0, sample_rows / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    # the sample is bounded, so it can go to every task and texts need no shuffle
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "quality", statistics().alias("stats")).select("doc_id", "quality", "stats.*").toPandas().sort_values(["doc_id", "quality", *STATISTICS])
    return fit_rules({k: rows[k].to_numpy(float) for k in STATISTICS}, rows["quality"].to_numpy(float))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Learns from the labelled ids of two of three parts.  Null texts count as
    empty and get a score too; without labels every score is 0.5.  Repeated
    rows are kept and other columns ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = id_remainder(F.col("doc_id"), 3) == 1
    model = train(rows.filter(~held), labels)
    scored = rows.select("doc_id", held.alias("held_out"), model.column().alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def good_documents(docs: DataFrame, labels: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``min_score`` or
    more.  Null texts count as empty ones; repeated rows stay or go together."""
    return docs.filter(train(docs, labels).column() >= min_score)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``documents``, learnt from ``labels``."""
    return document_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
