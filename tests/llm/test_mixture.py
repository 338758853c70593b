import os

from tokenizers import Tokenizer

from scorekit.llm.mixture import mixture_by_stage
from scorekit.session import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _tokens string"
LABELS = "doc_id long, quality int"


def test_counts_by_language_and_source_after_each_stage(spark):
    ship_package(spark)
    rows = [(1, "one two three", "en", "web", 13, "x"), (1, "one two three", "en", "web", 13, "x"),
            (2, "eins zwei", "de", "web", 9, None), (3, None, None, None, None, None), (4, "", "en", "web", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixture_by_stage(docs, spark.createDataFrame([], LABELS), [
        ("english", lambda d: d.filter("lang = 'en'")), ("none", lambda d: d.filter("false"))]).collect()

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = {r[0]: len(t.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows}
    english, everything = 2 * size[1] + size[4], 2 * size[1] + size[2] + size[3] + size[4]
    assert {tuple(r)[:6] for r in found} == {
        (0, "input", "en", "web", 3, english), (0, "input", "de", "web", 1, size[2]), (0, "input", None, None, 1, size[3]),
        (1, "english", "en", "web", 3, english)}
    assert all(r["mean_quality"] == 0.5 for r in found)         # nothing is labelled
    shares = {(r["stage_no"], r["lang"]): r["token_share"] for r in found}
    assert shares[1, "en"] == 1 and shares[0, "en"] == english / everything


def test_an_empty_table_has_no_mixture(spark):
    ship_package(spark)
    assert mixture_by_stage(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS), []).count() == 0
