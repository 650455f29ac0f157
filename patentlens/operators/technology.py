"""Technology area of a title from a vocabulary of terms and word forms.

The vocabulary (``tech_terms``: term_id, category, priority, term, forms) is
usually a small curated table.  A phrase term (one with a space) scores 2 when
it is a plain substring of the lower-cased title; a single-word term scores 1
when one of its forms equals a word of the title (maximal runs of letters and
digits).  Each term counts once.

Two plans give the same results:

* compiled: a vocabulary of up to ``MAX_TERMS`` terms is read once and turned
  into one column expression, so scoring is a projection with no join and no
  shuffle;
* joined: a larger vocabulary stays a DataFrame.  The distinct titles are
  exploded into their words and meet the word forms in an equi-join; phrases
  meet the titles on the word that follows the phrase's first space (or its
  first ``PREFIX_KEY_CHARS`` letters, when that word ends the phrase) and are
  then confirmed by a substring test.  Scores are summed per title and joined
  back, so the cost grows with the titles and the vocabulary, not with their
  product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER_AREA = "Other / General"
# Vocabularies up to this many terms are compiled into the plan; larger ones
# are joined.
MAX_TERMS = 5_000
# Letters of a phrase's last word used as its join key when that word follows
# the phrase's only space (a title word need only start with it).
PREFIX_KEY_CHARS = 4
# technology_scores emits one row per title and category; on the joined plan
# the categories meet the titles in chunks of about this size.
CHUNK_CATEGORIES = 1_000

VOCAB_COLUMNS = ["term_id", "category", "priority", "term", "forms"]

Vocabulary = list[dict] | DataFrame


def load_vocabulary(tech_terms: DataFrame, max_terms: int = MAX_TERMS) -> Vocabulary:
    """The compiled vocabulary (a list of term dicts in term_id order) when it
    has at most ``max_terms`` terms; otherwise the table itself, which the
    scorers then join."""
    terms = tech_terms.select(*VOCAB_COLUMNS)
    if terms.limit(max_terms + 1).count() > max_terms:
        return terms
    return [r.asDict() for r in terms.orderBy("term_id").collect()]


def _categories(vocab: list[dict]) -> list[tuple[str, int]]:
    cats = {}
    for r in vocab:
        cats[r["category"]] = min(r["priority"], cats.get(r["category"], r["priority"]))
    return sorted(cats.items(), key=lambda kv: (kv[1], kv[0]))


def title_words(title: Column) -> Column:
    """The words of a lower-cased title: maximal runs of letters and digits."""
    return F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{N}]+"), 0)


def _term_points(lowered: Column, words: Column, r: dict) -> Column:
    """Points of one vocabulary term for a title: 2 for a phrase found as a
    substring, 1 for a single word whose forms include a title word."""
    term = r["term"].lower()
    if " " in term:
        return F.when(F.contains(lowered, F.lit(term)), F.lit(2)).otherwise(F.lit(0))
    forms = F.array(*[F.lit(f.lower()) for f in (r["forms"] or [term])])
    return F.when(F.arrays_overlap(words, forms), F.lit(1)).otherwise(F.lit(0))


def _category_points(title: Column, vocab: list[dict], words: Column) -> list[tuple[str, int, Column]]:
    """(category, priority, score) per category in priority order; the
    scores are zero for a null title or the title ``Unknown``."""
    lowered = F.lower(title)
    scorable = title.isNotNull() & (title != F.lit("Unknown"))
    out = []
    for cat, prio in _categories(vocab):
        score = F.lit(0).cast("bigint")
        for r in vocab:
            if r["category"] == cat:
                score = score + _term_points(lowered, words, r)
        out.append((cat, prio, F.when(scorable, score).otherwise(F.lit(0)).cast("bigint")))
    return out


def category_scores(title: Column, vocab: list[dict], words: Column | None = None) -> Column:
    """array<struct<category, priority, score>>, one entry per category in
    priority order; all zeros for a null title or the title ``Unknown``.

    ``words`` is a column already holding :func:`title_words` of the title;
    every single-word term is tested against it, so it should be computed
    once per row rather than once per term."""
    points = _category_points(title, vocab, title_words(title) if words is None else words)
    return F.array(*[F.struct(F.lit(cat).alias("category"), F.lit(prio).alias("priority"), score.alias("score"))
                     for cat, prio, score in points])


def top_category(title: Column, vocab: list[dict], words: Column | None = None) -> Column:
    """struct<score, neg_priority, category> of the highest score, the lowest
    priority winning ties.  Built without lambdas, so it compiles with the
    rest of the projection."""
    scores = category_scores(title, vocab, words)
    return F.array_max(F.transform(scores, lambda s: F.struct(
        s["score"].alias("score"), (-s["priority"]).alias("neg_priority"), s["category"].alias("category"))))


def best_area(top: Column) -> Column:
    """struct<tech_area, best_score> from :func:`top_category`: ``Other /
    General`` when no category scores."""
    return F.when(top["score"] > 0, F.struct(top["category"].alias("tech_area"), top["score"].alias("best_score"))) \
        .otherwise(F.struct(F.lit(OTHER_AREA).alias("tech_area"), F.lit(0).cast("bigint").alias("best_score")))


def technology_scores(df: DataFrame, vocab: Vocabulary, title_col: str = "title") -> DataFrame:
    """(app_number, category, priority, score): every category per row, zeros included."""
    if isinstance(vocab, DataFrame):
        return _joined_scores(df, vocab, title_col)
    scores = category_scores(F.col(title_col), vocab, F.col("_words"))
    return df.select("app_number", title_col, title_words(F.col(title_col)).alias("_words")) \
        .select("app_number", F.explode(scores).alias("s")) \
        .select("app_number", "s.category", F.col("s.priority").cast("int").alias("priority"), "s.score")


def classify_technology(df: DataFrame, vocab: Vocabulary, title_col: str = "title",
                        words_col: str | None = None) -> DataFrame:
    """Add ``tech_area`` and ``best_score``.  ``words_col`` names a column
    already holding :func:`title_words` of the title, kept in the output."""
    if isinstance(vocab, DataFrame):
        return _joined_classify(df, vocab, title_col)
    words = words_col or "_words"
    if words_col is None:
        df = df.withColumn(words, title_words(F.col(title_col)))
    top = top_category(F.col(title_col), vocab, F.col(words))
    out = df.withColumn("_top", top).withColumn("_best", best_area(F.col("_top"))) \
        .withColumn("tech_area", F.col("_best.tech_area")) \
        .withColumn("best_score", F.col("_best.best_score")).drop("_best", "_top")
    return out if words_col else out.drop(words)


def matched_terms(title: Column, vocab: list[dict], words: Column | None = None) -> Column:
    """array<struct<category, term, points>>: the vocabulary terms a title
    scores on, by category priority and then vocabulary order; empty for a
    null title or the title ``Unknown``."""
    words = title_words(title) if words is None else words
    lowered = F.lower(title)
    scorable = title.isNotNull() & (title != F.lit("Unknown"))
    order = {cat: i for i, (cat, _) in enumerate(_categories(vocab))}
    entries = []
    for r in sorted(vocab, key=lambda r: (order[r["category"]], r["term_id"])):
        points = _term_points(lowered, words, r)
        entries.append(F.when(scorable & (points > 0), F.struct(
            F.lit(r["category"]).alias("category"), F.lit(r["term"]).alias("term"),
            points.cast("bigint").alias("points"))))
    return F.array_compact(F.array(*entries))


def technology_term_matches(df: DataFrame, vocab: Vocabulary, title_col: str = "title") -> DataFrame:
    """Add ``tech_area``, ``best_score`` and ``matched_terms`` (see
    :func:`matched_terms`), so each area can be traced to the terms that
    gave it."""
    if isinstance(vocab, DataFrame):
        return _joined_term_matches(df, vocab, title_col)
    out = classify_technology(df.withColumn("_words", title_words(F.col(title_col))), vocab, title_col, "_words")
    return out.withColumn("matched_terms", matched_terms(F.col(title_col), vocab, F.col("_words"))).drop("_words")


# ---------------------------------------------------------------------------
# Joined plan, for vocabularies too large to compile
# ---------------------------------------------------------------------------


def _scorable_titles(df: DataFrame, title_col: str) -> DataFrame:
    """Distinct titles that can score: not null and not ``Unknown``."""
    t = F.col(title_col)
    return df.where(t.isNotNull() & (t != F.lit("Unknown"))).select(t.alias("title")).distinct()


def _word_points(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """(title, term_id, points=1) for single-word terms one of whose forms is
    a word of the title; a term with no forms counts as its own form."""
    forms = F.when(F.size("forms") > 0, F.col("forms")).otherwise(F.array(F.col("term")))
    single = terms.where(~F.col("term").contains(" ")).select(
        "term_id", F.explode(F.array_distinct(F.transform(forms, F.lower))).alias("word"))
    words = titles.select("title", F.explode(F.array_distinct(title_words(F.col("title")))).alias("word"))
    return words.join(single, "word").select("title", "term_id").distinct() \
        .withColumn("points", F.lit(1).cast("bigint"))


def _phrase_points(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """(title, term_id, points=2) for phrase terms found in the lower-cased title.

    If a title contains a phrase, the text after the phrase's first space
    starts a space-separated token of the title (not its first).  When more
    words follow, that token equals the phrase's second word; when the second
    word ends the phrase, the token starts with it.  So each phrase gets one
    key, each title token a few, and only candidates that share a key are
    tested with the full substring rule."""
    phrases = terms.where(F.col("term").contains(" ")).select("term_id", F.lower("term").alias("phrase"))
    rest = F.col("phrase").substr(F.instr("phrase", " ") + 1, F.lit(1 << 30))
    whole = F.instr(rest, " ") > 0
    keyed = phrases.select(
        "term_id", "phrase",
        F.when(whole, F.lit("word")).otherwise(F.lit("prefix")).alias("mode"),
        F.when(whole, F.substring_index(rest, " ", 1)).otherwise(rest.substr(1, PREFIX_KEY_CHARS)).alias("key"))

    tokens = titles.select("title", F.posexplode(F.split(F.lower("title"), " ")).alias("i", "token")) \
        .where(F.col("i") >= 1)
    key_type = "struct<mode:string,key:string>"
    keys = [F.struct(F.lit("word").alias("mode"), F.col("token").alias("key"))] + [
        F.when(F.length("token") >= n, F.struct(F.lit("prefix").alias("mode"), F.col("token").substr(1, n).alias("key")))
        for n in range(PREFIX_KEY_CHARS + 1)]
    probe = tokens.select("title", F.explode(F.array_compact(F.array(*keys)).cast(f"array<{key_type}>")).alias("k")) \
        .select("title", "k.mode", "k.key")

    candidates = probe.join(keyed, ["mode", "key"]).select("title", "term_id", "phrase").distinct()
    return candidates.where(F.contains(F.lower("title"), F.col("phrase"))) \
        .select("title", "term_id", F.lit(2).cast("bigint").alias("points"))


def _title_matches(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """(title, term_id, term, category, cat_priority, points) for every term a
    title scores on; a category's priority is the highest of its terms'."""
    cats = terms.groupBy("category").agg(F.min("priority").alias("cat_priority"))
    pts = _word_points(titles, terms).unionByName(_phrase_points(titles, terms))
    return pts.join(terms.select("term_id", "term", "category"), "term_id").join(cats, "category")


def _title_category_scores(matches: DataFrame) -> DataFrame:
    return matches.groupBy("title", "category", "cat_priority").agg(F.sum("points").alias("score"))


def _title_areas(matches: DataFrame) -> DataFrame:
    """(title, top): top is struct<score, neg_priority, category> of the best
    category, as :func:`top_category` builds it."""
    return _title_category_scores(matches).groupBy("title").agg(F.max(F.struct(
        "score", (-F.col("cat_priority")).alias("neg_priority"), "category")).alias("top"))


def _join_back(df: DataFrame, per_title: DataFrame, title_col: str) -> DataFrame:
    """Left join of the rows to their title's result.  The per-title side has
    one row per distinct title, so adaptive execution broadcasts it when it
    is small; otherwise a title shared by a large share of the rows is a
    skewed partition of the row side, which its skew-join handling splits."""
    per_title = per_title.withColumnRenamed("title", "_title")
    return df.join(per_title, F.col(title_col) == F.col("_title"), "left").drop("_title")


def _with_area(df: DataFrame) -> DataFrame:
    return df.withColumn("_best", best_area(F.col("_top"))) \
        .withColumn("tech_area", F.col("_best.tech_area")) \
        .withColumn("best_score", F.col("_best.best_score")).drop("_best", "_top")


def _joined_classify(df: DataFrame, terms: DataFrame, title_col: str) -> DataFrame:
    areas = _title_areas(_title_matches(_scorable_titles(df, title_col), terms))
    return _with_area(_join_back(df, areas.withColumnRenamed("top", "_top"), title_col))


def _joined_term_matches(df: DataFrame, terms: DataFrame, title_col: str) -> DataFrame:
    matches = _title_matches(_scorable_titles(df, title_col), terms)
    areas = _title_areas(matches)
    listed = matches.groupBy("title").agg(F.array_sort(F.collect_list(F.struct(
        "cat_priority", "category", "term_id", "term", "points"))).alias("_m"))
    per_title = areas.join(listed, "title").select(
        "title", F.col("top").alias("_top"),
        F.transform("_m", lambda m: F.struct(m["category"].alias("category"), m["term"].alias("term"),
                                             m["points"].alias("points"))).alias("matched_terms"))
    empty = F.array().cast("array<struct<category:string,term:string,points:bigint>>")
    out = _with_area(_join_back(df, per_title, title_col))
    return out.withColumn("matched_terms", F.coalesce("matched_terms", empty))


def _joined_scores(df: DataFrame, terms: DataFrame, title_col: str) -> DataFrame:
    cats = terms.groupBy("category").agg(F.min("priority").alias("priority"))
    chunks = cats.count() // CHUNK_CATEGORIES + 1
    listed = cats.groupBy(F.pmod(F.xxhash64("category"), F.lit(chunks)).alias("chunk")) \
        .agg(F.collect_list(F.struct("category", "priority")).alias("listed"))
    # Scores travel as one small map per title, so only the rows of the input
    # cross the join; the categories are added afterwards by a projection.
    per_title = _title_category_scores(_title_matches(_scorable_titles(df, title_col), terms)) \
        .groupBy("title").agg(F.map_from_entries(F.collect_list(F.struct("category", "score"))).alias("_scores"))
    rows = _join_back(df.select("app_number", title_col), per_title, title_col)
    numbered = rows.select("app_number", "_scores", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"))
    # A vocabulary has no nulls; the defaults give both plans the same schema.
    return numbered.join(listed, "chunk").select("app_number", "_scores", F.explode("listed").alias("c")).select(
        "app_number", F.coalesce("c.category", F.lit("")).alias("category"),
        F.coalesce(F.col("c.priority").cast("int"), F.lit(0)).alias("priority"),
        F.coalesce(F.try_element_at("_scores", F.col("c.category")), F.lit(0).cast("bigint")).alias("score"))
