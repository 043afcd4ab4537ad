"""Cross-validation of many model settings in one pass over the corpus.

A model leaves one fold of the rows out, keeps terms from some document
frequency on, and smooths its estimates.  All of them are built together: a
row of the weights is keyed by the fold left out and by the threshold, and the
smoothings differ only in the last step.  The formulas are those of
:class:`moodflow.operators.naive_bayes.SentimentModel`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.operators.features import ROW_KEY

FOLDS = 5
MIN_DFS = (1, 2, 4, 8)
SMOOTHINGS = (0.1, 1.0, 10.0)

_MODEL = ["left_out", "min_df"]


def _frequencies_without(rows: DataFrame, folds: int) -> DataFrame:
    """``term, df, used``: for each fold, document ids with the term outside it, and whether any row there has it."""
    term = rows.select("doc_id", "fold", F.explode(F.array_distinct("terms")).alias("term"))
    where = term.groupBy("doc_id", "term").agg(F.bit_or(F.expr("shiftleft(1L, fold)")).alias("in_folds"))
    outside = [F.col("in_folds").bitwiseAND(F.lit(~(1 << f))) != 0 for f in range(folds)]
    return where.groupBy("term").agg(
        F.array(*(F.count_if(o & F.col("doc_id").isNotNull()) for o in outside)).alias("df"),
        F.array(*(F.max(o) for o in outside)).alias("used"),
    )


def _weights(docs: DataFrame, n_rows: dict[int, int], min_dfs) -> DataFrame:
    """TF-IDF weights of every row's terms in every model: the row, the model, ``term, weight``."""
    models = F.array(*(
        F.struct(F.lit(f).alias("left_out"), F.lit(m).alias("min_df"), F.lit(float(n)).alias("n_rows"))
        for f, n in n_rows.items() for m in min_dfs
    ))
    each = docs.select("*", F.inline(models))
    kept = each.withColumn("entries", F.filter("entries", lambda e: F.get(e["df"], F.col("left_out")) >= F.col("min_df")))
    total = F.aggregate("entries", F.lit(0).cast("long"), lambda total, e: total + e["n"])
    weighed = kept.withColumn("total", total).select(*[c for c in kept.columns if c != "entries"], "total", F.inline("entries"))
    return weighed.withColumn("weight", F.col("n") / F.col("total") * F.col("n_rows") / F.get("df", F.col("left_out")))


def cross_validate(
    rows: DataFrame, folds: int = FOLDS, min_dfs=MIN_DFS, smoothings=SMOOTHINGS, key=ROW_KEY
) -> DataFrame:
    """How many rows each setting labels right: ``min_df, smoothing, tested, correct, accuracy, rank``.

    ``rows`` are training rows (``*key, doc_id, label, terms``) with a
    ``fold`` from 0 to ``folds - 1``.  Each is labelled by a model of the other
    folds' rows, and is wrong if there are none.  The best setting has rank 1;
    of equal ones that with the lower threshold, then the lower smoothing.
    """
    key, spark = list(key), rows.sparkSession
    rows = rows.select(*key, "fold", "doc_id", "label", "terms").persist(StorageLevel.MEMORY_AND_DISK)
    terms = _frequencies_without(rows, folds).persist(StorageLevel.MEMORY_AND_DISK)
    counts = rows.select("*", F.explode("terms").alias("term")).groupBy(*key, "fold", "label", "term").agg(F.count(F.lit(1)).alias("n"))
    entry = F.struct("term", "n", "df")
    docs = counts.join(terms, "term").groupBy(*key, "fold", "label").agg(F.collect_list(entry).alias("entries"))
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Per fold a row for each label, and the size of the vocabulary without the fold.
        labelled = [tuple(r) for r in rows.groupBy("fold", "label").count().collect()]
        vocabulary = terms.agg(*(F.count_if(F.get("used", F.lit(f))) for f in range(folds))).first()
        others = {f: {label: 0 for g, label, _ in labelled if g != f} for f in range(folds)}
        for f, classes in others.items():
            for g, label, n in labelled:
                if g != f:
                    classes[label] += n
        n_rows = {f: sum(classes.values()) for f, classes in others.items() if classes}
        tested = sum(n for _, _, n in labelled)
        correct = _correct(rows.select(*key, "fold", "label"), docs, others, n_rows, vocabulary, min_dfs, smoothings, key)
    finally:
        for df in (rows, terms, docs):
            df.unpersist()
    grid = [(m, s, tested, correct.get((m, s), 0)) for m in min_dfs for s in smoothings]
    order = Window.orderBy(F.desc("correct"), "min_df", "smoothing")  # a row for each setting
    return spark.createDataFrame(grid, "min_df int, smoothing double, tested bigint, correct bigint").select(
        "*", F.try_divide("correct", "tested").alias("accuracy"), F.row_number().over(order).alias("rank")
    )


def _correct(rows, docs, others, n_rows, vocabulary, min_dfs, smoothings, key) -> dict[tuple[int, float], int]:
    """Rows labelled right, by threshold and smoothing."""
    if not n_rows:
        return {}
    weights = _weights(docs, n_rows, min_dfs)
    sums = weights.where("fold != left_out").groupBy(*_MODEL, "term", "label").agg(F.sum("weight").alias("s"))
    totals = {tuple(r)[:3]: r["total"] for r in sums.groupBy(*_MODEL, "label").agg(F.sum("s").alias("total")).collect()}

    # Every model's classes, with what smoothing adds to the score of a class and to that of a unit of weight.
    def parts(f: int, m: int, label: str) -> Column:
        total, n, classes = totals.get((f, m, label), 0.0), others[f][label], len(others[f])
        terms = [
            F.struct(
                F.lit(s).alias("smoothing"),
                (F.log(F.lit(n + s)) - F.log(F.lit(n_rows[f] + classes * s))).alias("prior"),
                F.log(F.lit(total + vocabulary[f] * s)).alias("norm"),
            )
            for s in smoothings
        ]
        return F.struct(F.lit(f).alias("left_out"), F.lit(m).alias("min_df"), F.lit(label).alias("guess"), F.array(*terms).alias("parts"))

    spark = rows.sparkSession
    classes = spark.range(1).select(F.inline(F.array(*(parts(f, m, c) for f in n_rows for m in min_dfs for c in others[f]))))
    by_term = sums.groupBy(*_MODEL, "term").agg(F.map_from_entries(F.collect_list(F.struct("label", "s"))).alias("sums"))
    hits = weights.where("fold = left_out").drop("label").join(by_term, [*_MODEL, "term"]).join(F.broadcast(classes), _MODEL)
    found = F.coalesce(F.try_element_at("sums", F.col("guess")), F.lit(0.0))
    logs = [F.sum(F.col("weight") * F.log(found + s)) for s in smoothings]
    hits = hits.groupBy(*key, "min_df", "guess").agg(F.sum("weight").alias("weight"), F.array(*logs).alias("logs"))

    tested = rows.join(F.broadcast(classes), F.col("fold") == F.col("left_out")).join(hits, [*key, "min_df", "guess"], "left")
    each = tested.select(*key, "label", "min_df", "guess", "weight", "logs", F.posexplode("parts").alias("i", "part"))
    of_terms = F.get("logs", F.col("i")) - F.col("weight") * F.col("part.norm")
    score = F.col("part.prior") + F.coalesce(of_terms, F.lit(0.0))
    guesses = each.groupBy(*key, "label", "min_df", F.col("part.smoothing").alias("smoothing")).agg(
        F.min_by("guess", F.struct((-score).alias("s"), "guess")).alias("guess")
    )
    right = guesses.where("guess = label").groupBy("min_df", "smoothing").count().collect()
    return {(r["min_df"], r["smoothing"]): r["count"] for r in right}
