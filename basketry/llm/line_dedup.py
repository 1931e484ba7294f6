"""Fuzzy line deduplication: keep one occurrence of lines that are nearly the same.

Lines are normalised to their words, without case, digits and marks. Two lines are
linked when their edit similarity is at least 0.75. To meet, they must share a key. The
keys of a line come from its features, its words or pairs of neighbouring words: they are
sorted, the longest first, and each of the first runs of two or three is a key. Lines that
differ in a few words have most features in common, so some run is the same in both. Long
words are rare, so few other lines have the same run, however many lines there are. Very
short lines, and scripts without spaces, have overlapping groups of characters as features.

All lines with the same key are compared, in two steps. They are sorted by the hash that
follows the run, which brings similar ones together, and each is compared with the one
before it; connected components join these links to groups. Then every two lines that have
a key in common but are still in different groups are compared as well. So a family of near
copies takes few comparisons, and no similar lines with a common key stay apart.

Only DataFrame expressions are used. Exact repeats are combined before features are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.graphs import connected_components
from basketry.session import TemporaryTables, stored

#: Lines with fewer characters, all in one or two short words, are left as they are: ordinary repeats such as "Yes."
LEAST_CHARS = 4
#: Groups of so many characters are features of lines from one length up to another, or from the first on without spaces.
GRAMS = ((3, 0, 40), (5, 30, None))
#: Pairs of words are features of lines from one length up to another, single words from a length on. Two lines with as
#: different lengths as linked ones can have always share a kind.
PAIR_LINE, WORD_LINE = (24, 240), 180
#: With more characters a word, as in scripts without spaces, a line has groups of characters.
LONG_WORDS = 12
#: The number of runs that are keys: for words, for words of lines from LONGEST_LINE on, and for groups of characters.
WORD_KEYS, MOST_WORD_KEYS, GRAM_KEYS = 10, 20, 16
LONGEST_LINE = 1000
#: Two single words with fewer letters together are no key without the next one.
KEY_LETTERS = 16
#: Edits are counted in whole words first from this length on.
CODED_LINE = 60
#: Least edit similarity, in percent of the longer line.
PERCENT = 75
#: Edits are counted in words instead of characters from this length on.
LONG_LINE = 500
#: Lines under one key are compared in parts of so many, so that a frequent key is spread over tasks.
PART = 1000


def line_words(line: Column) -> Column:
    """The line's words in lower case; ASCII digits, marks and white space only separate them."""
    return F.array_remove(F.split(F.lower(line), "[\\x00-\\x60\\x7B-\\x7F]+"), "")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line: its document (id and text hash), place, text and key."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Hashed before the text is split, or else each line would hash the whole text again.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line_key", F.xxhash64("line"))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """``line_key, line, n_words, first_at, times`` of the distinct lines, reduced to their words."""
    found = lines.groupBy("line_key").agg(
        F.first("line").alias("line"), F.min(F.struct("doc_id", "text_hash", "line_no")).alias("first_at"), F.count("*").alias("times")
    )
    worded = found.select("line_key", line_words(F.col("line")).alias("words"), "first_at", "times")
    return worded.select("line_key", F.array_join("words", " ").alias("line"), F.size("words").alias("n_words"), "first_at", "times")


def _ranked(text: Column, length: Column) -> Column:
    """A number for a word or pair of words: the longer it is, the smaller, and by hash for the same length."""
    return F.xxhash64(text).bitwiseAND(F.lit(2**56 - 1)) - F.least(length, F.lit(127)).cast("bigint") * F.lit(2**56)


def _runs(lines: DataFrame, features: Column, count: Column | int, run: int, letters: int = 0) -> DataFrame:
    """``line_key, size, block_key, next``: up to ``count`` runs of a line's sorted features, and the one after each.

    With ``letters``, a run of ranked words that has fewer takes in the next word.
    """
    count = F.lit(count) if isinstance(count, int) else count
    sorted_features = F.slice(F.sort_array(F.array_distinct(features)), F.lit(1), count + run)
    hashed = lines.select("line_key", "size", sorted_features.alias("hashes"), count.alias("count"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.least("count", F.size("hashes") - run + 1) - 1))
    at = [F.get("hashes", F.col("k") + j) for j in range(run + 1)]
    key = F.xxhash64(*at[:run])
    if letters:
        found = sum((-F.shiftright(F.coalesce(x, F.lit(0)), 56) for x in at[:run]), F.lit(0))
        key = F.when(found >= letters, key).otherwise(F.xxhash64(*at))
    return hashed.select("line_key", "size", "hashes", F.explode(starts).alias("k")).select(
        "line_key", "size", key.alias("block_key"), F.hash(at[run]).alias("next")
    )


def _block_keys(lines: DataFrame) -> DataFrame:
    """The runs of every line, of words, of pairs of words, of groups of characters or of several kinds."""
    size, n_words = F.col("size"), F.col("n_words")
    worded = lines.where(n_words > 1).select("line_key", "size", F.split("line", " ").alias("words"))
    pairs = F.zip_with(
        F.array_prepend("words", ""), F.array_append("words", ""), lambda a, b: _ranked(F.concat_ws(" ", a, b), F.length(a) + F.length(b))
    )
    keys = _runs(worded.where((size >= PAIR_LINE[0]) & (size < PAIR_LINE[1])), pairs, WORD_KEYS, 2)
    count = F.when(size < LONGEST_LINE, WORD_KEYS).otherwise(MOST_WORD_KEYS)
    words = F.transform("words", lambda w: _ranked(w, F.length(w)))
    keys = keys.union(_runs(worded.where(size >= WORD_LINE), words, count, 2, KEY_LETTERS))
    for gram, shortest, longest in GRAMS:
        those = (size >= shortest) & ((size > LONG_WORDS * n_words) if longest is None else (size < longest))
        grams = F.regexp_extract_all(F.concat(F.lit(" "), "line", F.lit(" ")), F.lit(f"(?s)(?=(.{{{gram}}}))"), F.lit(1))
        keys = keys.union(_runs(lines.where(those), F.transform(grams, lambda g: F.xxhash64(g)), GRAM_KEYS, 3))
    return keys


def _shared_keys(keys: DataFrame) -> DataFrame:
    """``line_key, size, block_key`` of the keys that several lines have, with ``last_line_key, last_size`` of the line before."""
    order = Window.partitionBy("block_key").orderBy("next", "line_key")
    last = [F.lag(c).over(order).alias(f"last_{c}") for c in ("line_key", "size")]
    placed = keys.select("line_key", "size", "block_key", *last, F.lead("line_key").over(order).alias("following"))
    return placed.where("last_line_key IS NOT NULL OR following IS NOT NULL").drop("following")


def _near(size: str, other: str, percent: int) -> Column:
    """Whether lines of these lengths can be similar: edits are at least the difference in length."""
    return F.least(size, other) * 100 >= F.greatest(size, other) * percent


def _meetings(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of lines that follow each other under some key and may be similar."""
    lines = F.col("line_key"), F.col("last_line_key")
    pairs = keys.where(_near("size", "last_size", percent) & (lines[0] != lines[1]))
    return pairs.select(F.least(*lines).alias("a"), F.greatest(*lines).alias("b")).distinct()


def _still_apart(keys: DataFrame, texts: DataFrame, groups: DataFrame, tables: TemporaryTables, percent: int) -> DataFrame:
    """Pairs ``a, b`` of lines that have a key in common and may be similar, but are in different ``groups``."""
    group = F.coalesce("component", "line_key").alias("group")
    grouped = texts.select("line_key", F.xxhash64("line").alias("text_key")).join(groups, "line_key", "left").select("line_key", "text_key", group)
    # Lines of one group with the same words are compared once.
    rows = keys.select("line_key", "size", "block_key").join(grouped, "line_key").groupBy("block_key", "text_key", "group").agg(
        F.min("line_key").alias("line_key"), F.min("size").alias("size")
    )
    block = Window.partitionBy("block_key")
    rows = rows.select(
        "line_key", "size", "block_key", "group", (F.min("group").over(block) != F.max("group").over(block)).alias("mixed"),
        F.floor((F.row_number().over(block.orderBy("line_key")) - 1) / PART).alias("part"),
        F.floor((F.count("*").over(block) - 1) / PART).alias("last_part"),
    )
    rows = tables.store(rows.where("mixed").drop("mixed"), "apart")
    # Each part meets itself and all later ones.
    first = rows.select("block_key", "part", F.explode(F.sequence("part", "last_part")).alias("later"), *[F.col(c).alias(f"a_{c}") for c in ("line_key", "size", "group")])
    second = rows.select("block_key", F.explode(F.sequence(F.lit(0).cast("bigint"), "part")).alias("part"), F.col("part").alias("later"), *[F.col(c).alias(f"b_{c}") for c in ("line_key", "size", "group")])
    pairs = first.join(second, ["block_key", "part", "later"]).where(
        (F.col("a_line_key") < F.col("b_line_key")) & (F.col("a_group") != F.col("b_group")) & _near("a_size", "b_size", percent)
    )
    return pairs.select(F.col("a_line_key").alias("a"), F.col("b_line_key").alias("b")).distinct()


def _coded(line: str) -> Column:
    """One of 4096 Chinese characters for each word, by its hash."""
    signs = F.split(F.lit("".join(map(chr, range(0x4E00, 0x5E00)))), "")
    return F.array_join(F.transform(F.split(line, " "), lambda w: F.get(signs, F.pmod(F.xxhash64(w), F.lit(4096)).cast("int"))), "")


def _texts(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``line_key, line, coded, longest`` of the lines with ``keys``: the words, a character for each, and the longest one's length."""
    longest = F.array_max(F.transform(F.split("line", " "), lambda w: F.length(w)))
    found = lines.join(keys.select("line_key").distinct(), "line_key", "left_semi")
    return found.select("line_key", "line", _coded("line").alias("coded"), longest.alias("longest"))


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose edits are few enough for the longer line.

    For lines of some length, edits of whole words are counted first, which takes a
    hundredth of the time. Each is at most as many edits as the longest word has letters,
    and lines with more than half of their words changed are no near copies.
    """
    # Pairs are small rows with much work each, and would be read by a few tasks otherwise.
    pairs = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for side in ("a", "b"):
        pairs = pairs.join(texts.toDF(side, *[f"{side}_{c}" for c in texts.columns[1:]]), side)
    size, n_words = (F.greatest(F.length(f"a_{c}"), F.length(f"b_{c}")) for c in ("line", "coded"))
    most, most_words = (F.floor(n * (100 - percent) / 100).cast("int") for n in (size, n_words))
    # Every different word that the other line lacks takes an edit, and this is counted fast however long the lines are.
    missing = F.greatest(*[F.size(F.array_except(F.split(f"{x}_coded", ""), F.split(f"{y}_coded", ""))) for x, y in ("ab", "ba")])
    bound = F.when(size >= LONG_LINE, most_words).otherwise(F.floor(n_words / 2).cast("int"))
    changed = F.when(missing > bound, -1)
    for part in (16, 4, 1):
        found = F.call_function("levenshtein", F.col("a_coded"), F.col("b_coded"), F.floor(bound / part).cast("int"))
        changed = changed.when(found >= 0, found) if part > 1 else changed.otherwise(found)
    changed = F.when((size >= CODED_LINE) & (size <= LONG_WORDS * n_words), changed)

    def edits(limit: Column) -> Column:
        return F.call_function("levenshtein", F.col("a_line"), F.col("b_line"), limit.cast("int")) >= 0

    def similar(changed: Column) -> Column:
        return (
            F.when(changed < 0, False)
            .when(changed * (F.greatest("a_longest", "b_longest") + 1) <= most, True)
            .when(changed.isNotNull() & (size >= LONG_LINE), changed <= most_words)
            # The work grows with the limit, and words of usual length need no more than this.
            .when(edits(F.least(most, F.coalesce(changed, F.lit(3)) * 6)), True)
            .otherwise(edits(most))
        )

    # A condition on the only element of an array, so that the words are compared once.
    return pairs.where(F.exists(F.array(changed), similar)).select("a", "b")


def similar_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, percent: int = PERCENT) -> DataFrame:
    """``line_key, component, keeper`` of the distinct lines that occur more than once, exactly or nearly.

    Lines that are linked directly or in steps share ``component``; ``keeper`` is the
    first occurrence of any of them by document id, text hash and place.
    """
    # Measured after they are stored: a filter on the words before would split every line twice.
    tables = TemporaryTables(docs.sparkSession)
    lines = tables.store(_distinct_lines(_lines(docs)), "lines")
    lines = lines.withColumn("size", F.length("line")).where(F.col("size") >= least_chars)
    keys = tables.store(_shared_keys(_block_keys(lines)), "keys")
    texts = tables.store(_texts(lines, keys), "texts")
    compared = tables.store(_meetings(keys, percent), "pairs")
    found = connected_components(_linked(compared, texts, percent)).withColumnRenamed("node", "line_key")
    apart = _still_apart(keys, texts, found, tables, percent).join(compared, ["a", "b"], "left_anti")
    links = _linked(apart, texts, percent)
    for side in ("a", "b"):
        links = links.join(found.toDF(side, "component"), side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
    merged = connected_components(links).toDF("component", "merged")
    grouped = lines.join(found, "line_key", "left").withColumn("component", F.coalesce("component", "line_key")).join(
        merged, "component", "left"
    ).select("line_key", F.coalesce("merged", "component").alias("component"), "first_at", "times")
    keepers = grouped.groupBy("component").agg(F.min("first_at").alias("keeper"), F.sum("times").alias("times"))
    repeated = keepers.where("times > 1").drop("times")
    groups = stored(grouped.select("line_key", "component").join(repeated, "component"), "line-groups")
    tables.delete()
    return groups


def line_verdicts(docs: DataFrame, **options) -> DataFrame:
    """Every line of every whole text and whether it stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, text_hash, line_no`` (from 0), ``group_id`` (the same for lines that are
    nearly the same) and ``kept``: of a group's occurrences, the first by document id,
    text hash and place stays, and so do all lines that are too short to compare. Null
    texts are one empty line. Rows with the same id and text are one document and get the
    same verdicts.
    """
    groups = similar_lines(docs, **options)
    placed = _lines(docs).select("doc_id", "text_hash", "line_no", "line_key").join(groups, "line_key", "left")
    here = F.struct("doc_id", "text_hash", "line_no")
    return placed.select(
        "doc_id", "text_hash", "line_no", F.coalesce("component", "line_key").alias("group_id"),
        (F.col("keeper").isNull() | here.eqNullSafe(F.col("keeper"))).alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all columns, the lines that ``line_verdicts`` rejects taken out of ``text``.

    Documents without such a line are returned as they are, null texts included; a
    document that loses all its lines keeps an empty text.
    """
    dropped = line_verdicts(docs, **options).where("NOT kept").groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("lines"))
    dropped = stored(dropped, "dropped-lines").alias("dropped")
    text = F.coalesce(F.col("kept.text").cast("string"), F.lit(""))
    same = F.col("kept.doc_id").eqNullSafe(F.col("dropped.doc_id")) & (F.xxhash64(text) == F.col("dropped.text_hash"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("dropped.lines", i)), "\n")
    text = F.when(F.col("dropped.lines").isNull(), F.col("kept.text")).otherwise(left).alias("text")
    return docs.alias("kept").join(dropped, same, "left").select(
        *[text if c == "text" else F.col(f"kept.`{c}`") for c in docs.columns]
    )
