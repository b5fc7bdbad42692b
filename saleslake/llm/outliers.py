"""Quality rules: fixed limits, then robust multivariate outliers of text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import Workspace

#: Statistics compared between documents, from counts of one text. Each has the least spread assumed for it, so
#: that a group whose texts are all alike doesn't turn harmless differences into outliers.
MEASURES = {
    "word_length": ("ln(1 + word_chars / n_words)", 0.1),
    "symbols": ("ln(1 + 100 * n_symbols / n_words)", 0.4),
    "dup_lines": ("n_dup_lines / n_lines", 0.1),
    "repeats": ("n_repeat_words / n_words", 0.08),
}
NAMES = list(MEASURES)
#: The 0.9999 quantile of the chi-squared distribution with four degrees of freedom.
CHI2_LIMIT = 23.51
#: Share of a group's documents whose scatter is made as small as possible.
CORE = 0.75
#: With so many documents, five for each measure, a group's own figures count as much as those of the wider group around it.
EVEN_GROUP = 5 * len(NAMES)
#: Figures of so many groups, about 200 bytes each, are sent to all tasks; more are joined by shuffling.
MOST_SENT = 100_000
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
#: Means of the measures and of their products, from which mean and scatter follow.
MOMENTS = f"array({', '.join(f'avg({m})' for m in [*NAMES, *(f'{NAMES[i]} * {NAMES[j]}' for i, j in PAIRS)])}) AS moments"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts of its words, lines, symbols and repetitions, all by SQL functions.

    Words repeat if they lie in a window of three words that occurs again in
    the text. Windows are compared by 64-bit hashes, which are sorted, so long
    texts take little more than linear time.
    """
    kept = [c for c in docs.columns if c != "text"]
    out = docs.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
    out = out.select(
        *kept,
        F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.expr(r"length(regexp_replace(text, '[^#*$%&|<>]+', ''))").cast("long").alias("n_symbols"),
    )
    out = out.select(
        *kept, "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(size(words) - 2, 0))").alias("windows"),
    )
    out = out.withColumn("ordered", F.expr("sort_array(windows)"))
    out = out.withColumn("again", F.expr("exists(transform(ordered, (h, i) -> i > 0 and h = get(ordered, i - 1)), x -> x)"))
    out = out.withColumn("placed", F.expr("if(again, sort_array(transform(windows, (h, i) -> struct(h as h, i as i))), null)"))
    out = out.withColumn(
        "starts",
        F.expr("sort_array(transform(filter(transform(placed, (x, j) -> struct(x.i as i, coalesce(x.h = get(placed, j - 1).h, false) or coalesce(x.h = get(placed, j + 1).h, false) as twice)), x -> x.twice), x -> x.i))"),
    )
    covered = "aggregate(transform(starts, (s, j) -> least(3, coalesce(get(starts, j + 1) - s, 3))), 0L, (n, x) -> n + x)"
    return out.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long"))).drop("windows", "ordered", "again", "placed", "starts")


def _distance() -> Column:
    """Squared Mahalanobis distance of the measures, by forward substitution with the Cholesky root from ``_with_shape``."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        value = F.col(name) - F.col(f"m{i}")
        for j, earlier in enumerate(solved):
            value = value - F.col(f"r{i}{j}") * earlier
        solved.append(value / F.col(f"r{i}{i}"))
    total = solved[0] * solved[0]
    for value in solved[1:]:
        total = total + value * value
    return total


def _with_shape(groups: DataFrame) -> DataFrame:
    """Add mean, Cholesky root of the scatter and its ``log_det`` to groups with ``moments``."""
    out = groups.withColumns({f"m{i}": F.get("moments", F.lit(i)) for i in range(len(NAMES))})
    for place, (i, j) in enumerate(PAIRS, len(NAMES)):
        value = F.get("moments", F.lit(place)) - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            value = value - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
        floor = MEASURES[NAMES[i]][1] ** 2
        out = out.withColumn(f"r{i}{j}", F.sqrt(F.greatest(value + floor, F.lit(floor))) if i == j else value / F.col(f"r{j}{j}"))
    return out.withColumn("log_det", sum((2 * F.ln(f"r{i}{i}") for i in range(len(NAMES))), F.lit(0.0)))


def _sent(groups: DataFrame) -> DataFrame:
    """Stored figures of groups, sent to all tasks if they are few, so that a large group's rows stay where they are."""
    return F.broadcast(groups) if groups.count() <= MOST_SENT else groups


def robust_moments(rows: DataFrame, work: Workspace, most_steps: int = 12) -> DataFrame:
    """``group``, its number of rows ``n`` and the ``moments`` of its core, by minimum covariance determinant.

    From two starts, the medians and the plain means, the rows nearest to the
    centre give the next mean and scatter, until no determinant gets smaller by
    over a thousandth or after ``most_steps``. The start with the smaller one
    counts. Junk can't widen the scatter that is to expose it. All steps are
    aggregates over groups, and groups may have any size.
    """
    medians = F.array(*(F.percentile_approx(n, 0.5, 1000) for n in NAMES))
    plain = work.store(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.expr(MOMENTS), medians.alias("medians")))
    # Moments without any scatter around the medians: only the least spreads count.
    still = F.array(*(F.get("medians", F.lit(i)) for i in range(len(NAMES))), *(F.get("medians", F.lit(i)) * F.get("medians", F.lit(j)) for i, j in PAIRS))
    first = plain.select(F.lit(0).alias("start"), "group", still.alias("moments")).unionAll(plain.select(F.lit(1), "group", "moments"))
    shapes = work.store(_with_shape(first))
    for step in range(most_steps):
        measured = rows.join(_sent(shapes), "group").select("start", "group", *NAMES, _distance().alias("distance"))
        limits = work.store(measured.groupBy("start", "group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")))
        core = measured.join(_sent(limits), ["start", "group"]).where("distance <= limit")
        before = shapes.select("start", "group", F.col("log_det").alias("before"))
        shapes = work.store(_with_shape(core.groupBy("start", "group").agg(F.expr(MOMENTS))))
        if step and shapes.join(before, ["start", "group"]).where("log_det < before - 0.001").isEmpty():
            break
    best = shapes.groupBy("group").agg(F.min_by("moments", F.struct("log_det", "start")).alias("moments"))
    return work.store(plain.select("group", "n").join(best, "group"))


def _blend(own: str, wider: str) -> Column:
    """Moments of a group, mixed with those of the wider group around it: the fewer its rows, the more."""
    n = F.col(f"{own}.n").cast("double")
    share = n * n / (n * n + EVEN_GROUP**2)
    return F.struct(F.col(f"{own}.n"), F.zip_with(f"{own}.moments", f"{wider}.moments", lambda a, b: share * a + (1 - share) * b).alias("moments"))


def outlier_distances(stats: DataFrame, work: Workspace) -> DataFrame:
    """Add ``distance``: how far each row of the stored ``stats`` lies from the robust centre of its language and source.

    The figures of a source are blended with those of its language, and these
    with those of all rows, by the number of rows. So no single document
    decides with whom a source is compared.
    """
    groups = {"own": F.concat(F.lit("source"), F.to_json(F.struct("lang", "source"))), "language": F.concat(F.lit("language"), F.to_json(F.struct("lang"))), "every": F.lit("all")}
    named = stats.withColumns(groups)
    moments = robust_moments(named.select(F.explode(F.array(*groups)).alias("group"), *NAMES), work)
    sources = named.select(*groups).distinct()
    for name in groups:
        sources = sources.join(moments.select(F.col("group").alias(name), F.struct("n", "moments").alias(f"{name}_figures")), name)
    sources = sources.withColumn("language_figures", _blend("language_figures", "every_figures"))
    sources = sources.select("own", _blend("own_figures", "language_figures")["moments"].alias("moments"))
    shapes = work.store(_with_shape(sources))
    return named.join(_sent(shapes), "own").select(*stats.columns, _distance().alias("distance"))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, limit: float = CHI2_LIMIT) -> DataFrame:
    """Judge every whole text by its statistics, compared with others of its language and source.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than the share ``max_repeated`` of repeated words. ``kept`` is false for
    these and for robust outliers whose squared distance exceeds ``limit``.
    The fewer documents a source has, the more it is compared with its whole
    language and with all documents. A handful of documents in all has nothing
    else to be compared with, and may hide outliers.
    Returns ``doc_id``, the counts, ``distance`` (null where the base rules
    fail), ``base_failed`` and ``kept``, one row per document. A null or empty
    text has no words and fails. Null languages and sources are groups of their
    own; repeated rows count each time; no documents give no rows.
    """
    work = Workspace(docs.sparkSession)
    counts = work.store(text_statistics(docs.select("doc_id", "lang", "source", "text")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    passed = counts.where(~F.col("base_failed")).select(*shown, "lang", "source", *(F.expr(e).alias(n) for n, (e, _) in MEASURES.items()))
    judged = outlier_distances(passed, work)
    return judged.select(*shown, "distance", F.lit(False).alias("base_failed"), (F.col("distance") <= limit).alias("kept")).unionAll(
        counts.where("base_failed").select(*shown, F.lit(None).cast("double").alias("distance"), "base_failed", F.lit(False).alias("kept"))
    )
