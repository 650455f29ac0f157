"""The joined technology scorer (for vocabularies too large to compile) gives
the same areas, scores and matched terms as the compiled one."""

from __future__ import annotations

from pyspark.sql import functions as F

from patentlens.operators import technology as T
from patentlens.plans.feed import Feed

# Made-up terms and titles for the test: phrases whose second word is cut
# inside a title word, three-word phrases, a double space, a trailing space,
# a term with no forms, mixed-case forms and two categories tied on priority.
EXTRA_TERMS = [
    (9001, "Test Alpha", 1, "neural net", ["neural net"]),
    (9002, "Test Alpha", 1, "lithium ion cell", ["lithium ion cell"]),
    (9003, "Test Beta", 1, "ai chip", ["ai chip"]),
    (9004, "Test Beta", 1, "x-ray  imaging", ["x-ray  imaging"]),
    (9005, "Test Gamma", 7, "end ", ["end "]),
    (9006, "Test Gamma", 7, "widget", []),
    (9007, "Test Gamma", 7, "Sprocket", ["Sprocket", "SPROCKETS"]),
    (9008, "Test Delta", 7, "gear", ["gear", "gears"]),
]

EXTRA_TITLES = [
    ("t-01", "Neural networks for lithium ion cells"),
    ("t-02", "Lithium ion cell balancing with a neural net"),
    ("t-03", "KAI CHIPS and ai chipsets"),
    ("t-04", "X-ray  imaging of a widget"),
    ("t-05", "X-ray imaging of a widget"),
    ("t-06", "the end of sprockets"),
    ("t-07", "gears and sprockets"),
    ("t-08", "Gears and sprockets"),
    ("t-09", None),
    ("t-10", "Unknown"),
    ("t-11", "unknown"),
    ("t-12", ""),
    ("t-13", "   "),
    ("t-14", "Neural networks for lithium ion cells"),
    ("t-15", "ending"),
    ("t-16", "Batteries, battery packs and gene expression"),
]


def _inputs(spark, sf001):
    terms = spark.read.parquet(f"{sf001}/tech_terms.parquet").select(*T.VOCAB_COLUMNS)
    extra = spark.createDataFrame(EXTRA_TERMS, terms.schema)
    terms = terms.unionByName(extra)
    titles = Feed(spark, sf001).corpus.select("app_number", "title") \
        .unionByName(spark.createDataFrame(EXTRA_TITLES, "app_number string, title string"))
    return terms, titles


def test_load_vocabulary_switches_plan(spark, sf001):
    terms = spark.read.parquet(f"{sf001}/tech_terms.parquet")
    assert isinstance(T.load_vocabulary(terms), list)
    assert not isinstance(T.load_vocabulary(terms, max_terms=3), list)


def test_joined_classify_matches_compiled(spark, sf001):
    terms, titles = _inputs(spark, sf001)
    compiled = T.load_vocabulary(terms)
    joined = T.load_vocabulary(terms, max_terms=0)
    a = {(r.app_number, r.title, r.tech_area, r.best_score) for r in
         T.classify_technology(titles, compiled).collect()}
    b = {(r.app_number, r.title, r.tech_area, r.best_score) for r in
         T.classify_technology(titles, joined).collect()}
    assert a == b
    got = {r[0]: (r[2], r[3]) for r in b}
    assert got["t-01"] == ("Test Alpha", 4)
    assert got["t-03"] == ("Test Beta", 2)
    assert got["t-04"][1] >= 2 and got["t-05"] != ("Test Beta", 2)
    assert got["t-09"] == ("Other / General", 0) and got["t-10"] == ("Other / General", 0)


def test_joined_scores_match_compiled(spark, sf001):
    terms, titles = _inputs(spark, sf001)
    compiled = T.technology_scores(titles, T.load_vocabulary(terms))
    joined = T.technology_scores(titles, T.load_vocabulary(terms, max_terms=0))
    assert compiled.schema == joined.schema
    a = sorted(compiled.collect())
    b = sorted(joined.collect())
    assert a == b


def test_joined_term_matches_match_compiled(spark, sf001):
    terms, titles = _inputs(spark, sf001)
    cols = ["app_number", "title", "tech_area", "best_score", "matched_terms"]
    compiled = T.technology_term_matches(titles, T.load_vocabulary(terms)).select(*cols)
    joined = T.technology_term_matches(titles, T.load_vocabulary(terms, max_terms=0)).select(*cols)

    def rows(df):
        return sorted((r.app_number, r.title or "", r.tech_area, r.best_score,
                       tuple((m.category, m.term, m.points) for m in r.matched_terms)) for r in df.collect())

    a, b = rows(compiled), rows(joined)
    assert a == b
    assert any(len(r[4]) >= 2 for r in b)


def test_joined_plan_has_no_python(spark, sf001):
    terms, titles = _inputs(spark, sf001)
    df = T.technology_term_matches(titles, T.load_vocabulary(terms, max_terms=0))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert df.where(F.col("tech_area").isNull()).count() == 0
