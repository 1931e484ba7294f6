"""Quality rules: fixed limits, then outliers among documents of the same language and source.

A few shares that don't depend on a text's length (word length, symbols, capitals,
repeated phrases) describe each document. For every language and source, the
minimum covariance determinant estimates where the ordinary half of the documents
lies and how it spreads: starting from all documents, the half nearest to the
current centre gives the next centre and covariance. Junk, even a fifth of a
source, so has no say in what counts as ordinary. Documents whose Mahalanobis
distance from the centre is beyond ``CUTOFF`` are rejected.

Only DataFrame expressions are used. Quantiles come from counts per bin, so a rerun
gives the same verdicts, and no group of documents is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.selection import pick, text_hash
from basketry.llm.text_columns import SPACES, chars_without, words_of
from basketry.session import cut_lineage

LEAST_WORDS = 50
#: Greatest share, in percent, of words in repeated three-word phrases.
MOST_REPEATED = 50
SYMBOLS = "#*$%&|<>"
#: A language and source with fewer documents is judged by its language, or else by all documents.
LEAST_DOCUMENTS = 200
STEPS = 4
#: Greatest accepted squared distance: 99.9 % of the chi-squared distribution with four degrees of freedom.
CUTOFF = 18.467
#: Covariance of four-dimensional normal data over that of its half nearest to the centre.
HALF_SCALE = 2.11

#: The transformed statistics, each with a spread that is always tolerated.
STATISTICS = {"word_length": 0.08, "symbols": 0.01, "capitals": 0.02, "repeats": 0.08}
_LEVELS = 3


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_m`` of word, symbol, line and phrase counts of each whole text."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    out = docs.withColumn("_words", words_of(F.col(text).cast("string")))
    out = out.withColumn(
        "_grams",
        F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"),
    )
    # Only texts with a repeated phrase need the places: phrases in order, equal ones side by side.
    out = out.withColumn(
        "_places",
        F.expr(
            "CASE WHEN size(array_distinct(_grams)) < size(_grams) "
            "THEN sort_array(transform(_grams, (h, i) -> struct(h AS h, i AS i))) END"
        ),
    )
    out = out.withColumn(
        "_places",
        F.expr(
            "sort_array(transform(filter(_places, (p, k) -> p.h <=> get(_places, k - 1).h OR p.h <=> get(_places, k + 1).h), p -> p.i))"
        ),
    )
    # A phrase covers three words, less what the phrase before it has covered.
    repeated = F.expr(
        "coalesce(aggregate(_places, struct(0L AS n, -3 AS last), "
        "(a, p) -> struct(a.n + least(3, p - a.last) AS n, p AS last), a -> a.n), 0L)"
    )
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return out.withColumn(
        "_m",
        F.struct(
            F.size("_words").cast("bigint").alias("n_words"),
            chars_without(body, SPACES).cast("bigint").alias("word_chars"),
            (F.length(body) - chars_without(body, SYMBOLS)).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            (F.length(body) - chars_without(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("bigint").alias("n_capitals"),
        ),
    ).drop("_words", "_grams", "_places")


def _statistics(m: str = "_m") -> dict[str, Column]:
    chars = F.greatest(F.col(f"{m}.word_chars"), F.lit(1)).cast("double")
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1)).cast("double")
    return {
        "word_length": F.log(chars / words),
        "symbols": F.col(f"{m}.n_symbols") / chars,
        "capitals": F.col(f"{m}.n_capitals") / chars,
        "repeats": F.col(f"{m}.n_repeat_words") / words,
    }


def base_failed(m: str = "_m") -> Column:
    words, repeated = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (words < LEAST_WORDS) | (repeated * 100 > words * MOST_REPEATED)


def _squared_distance(values: list[Column], at: str = "") -> Column:
    """Squared Mahalanobis distance of ``values`` from ``mean_i`` with the Cholesky factor ``l_i_j``."""
    parts: list[Column] = []
    for i, value in enumerate(values):
        rest = value - F.col(f"{at}mean_{i}")
        for j, part in enumerate(parts):
            rest = rest - F.col(f"{at}l_{i}_{j}") * part
        parts.append(rest / F.col(f"{at}l_{i}_{i}"))
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _centres(rows: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per ``level, a, b``: number of rows, means and the Cholesky factor of ``scale`` times the covariance."""
    names = list(STATISTICS)
    cells = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = rows.groupBy("level", "a", "b").agg(
        F.count("*").alias("n"),
        *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in cells],
    )
    for i, j in cells:  # row by row; each step needs the factors before it
        value = F.col(f"c_{i}_{j}") * scale + (F.lit(STATISTICS[names[i]] ** 2) if i == j else F.lit(0.0))
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}"))
    return out.drop(*[f"c_{i}_{j}" for i, j in cells])


def _medians(rows: DataFrame) -> DataFrame:
    """Per ``level, a, b`` the median of ``distance`` to within a percent, from counts per bin."""
    bins = rows.groupBy("level", "a", "b", F.floor(F.log(F.col("distance") + 1e-6) * 100).alias("bin")).count()
    order = Window.partitionBy("level", "a", "b").orderBy("bin")
    whole = Window.partitionBy("level", "a", "b")
    return (
        bins.withColumn("below", F.sum("count").over(order)).withColumn("total", F.sum("count").over(whole))
        .where("2 * below >= total").groupBy("level", "a", "b").agg(F.exp((F.min("bin") + 1) / 100).alias("median"))
    )


def _levels(rows: DataFrame) -> DataFrame:
    """Each row once for its language and source, once for its language and once for all documents."""
    return rows.withColumn("level", F.explode(F.array(*[F.lit(k) for k in range(_LEVELS)]))).select(
        "level", F.when(F.col("level") < 2, F.col("lang")).alias("a"), F.when(F.col("level") < 1, F.col("source")).alias("b"),
        *STATISTICS,
    )


def _same_group(left: str, right: str) -> Column:
    keys = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in ("level", "a", "b")]
    return keys[0] & keys[1] & keys[2]


def ordinary_ranges(measured: DataFrame) -> DataFrame:
    """Per language and source the centre and Cholesky factor that apply to its documents.

    ``measured`` has ``lang, source`` and ``_m``. Documents that fail the fixed limits take no part.
    """
    rows = measured.where(~base_failed()).select("lang", "source", *[v.alias(k) for k, v in _statistics().items()])
    rows = cut_lineage(_levels(rows))
    distance = _squared_distance([F.col(name) for name in STATISTICS])
    centres = cut_lineage(_centres(rows))
    for _ in range(STEPS):
        near = rows.alias("r").join(centres.alias("c"), _same_group("r", "c")).select("r.*", distance.alias("distance"))
        medians = cut_lineage(_medians(near))
        half = near.alias("r").join(medians.alias("c"), _same_group("r", "c")).where("distance <= median").select("r.*")
        centres = cut_lineage(_centres(half, HALF_SCALE))
    sizes = rows.groupBy("level", "a", "b").agg(F.count("*").alias("size"))
    fitted = (
        centres.alias("r").join(sizes.alias("c"), _same_group("r", "c")).select("r.*", "size")
    )
    fitted = cut_lineage(fitted)
    # The finest level with enough documents; the last one always applies.
    groups = measured.select("lang", "source").distinct().withColumn("level", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    groups = groups.select(
        "lang", "source", "level", F.when(F.col("level") < 2, F.col("lang")).alias("a"), F.when(F.col("level") < 1, F.col("source")).alias("b")
    )
    values = [c for c in fitted.columns if c not in ("level", "a", "b", "size", "n")]
    chosen = (
        groups.alias("r").join(fitted.alias("c"), _same_group("r", "c"))
        .where(f"c.size >= {LEAST_DOCUMENTS} OR c.level = {_LEVELS - 1}")
        .groupBy("lang", "source").agg(F.min_by(F.struct(*[F.col(f"c.{v}") for v in values]), "c.level").alias("range"))
    )
    return cut_lineage(chosen.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "range.*"))


def judge(measured: DataFrame, ranges: DataFrame) -> DataFrame:
    """``measured`` with ``_failed``, ``_distance`` (squared, null if the fixed limits decide) and ``_kept``."""
    names = [c for c in ranges.columns if c not in ("_lang", "_source")]
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    joined = measured.join(ranges.select("_lang", "_source", F.struct(*names).alias("_range")), same, "left")
    distance = _squared_distance(list(_statistics().values()), "_range.")
    out = joined.withColumn("_failed", base_failed()).withColumn("_distance", F.when(~F.col("_failed"), distance))
    kept = ~F.col("_failed") & F.coalesce(F.col("_distance") <= CUTOFF, F.lit(True))
    return out.withColumn("_kept", kept).drop("_lang", "_source", "_range")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every whole text.

    ``docs`` has ``doc_id, text, lang`` and ``source``; other columns are ignored.
    Returns ``doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated
    phrases), ``distance`` (squared; null if ``base_failed``) and ``kept``. Null texts
    count as empty and fail; null languages and sources are values of their own.
    Each row is judged by itself, repeated or not.
    """
    measured = measure(docs.select("doc_id", "text", text_hash().alias("text_hash"), "lang", "source"))
    measured = cut_lineage(measured.drop("text"))
    judged = judge(measured, ordinary_ranges(measured))
    counts = [f"_m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select(
        "doc_id", "text_hash", *counts,
        F.col("_failed").alias("base_failed"), F.col("_distance").alias("distance"), F.col("_kept").alias("kept"),
    )


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    return pick(docs, judge_documents(docs).where("NOT kept"), "left_anti")
