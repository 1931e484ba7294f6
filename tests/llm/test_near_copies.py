"""The n-gram join and fuzzy line dedup against brute force over all pairs."""

from __future__ import annotations

import numpy as np

from basketry.llm.graphs import connected_components
from basketry.llm.line_dedup import drop_repeated_lines, line_verdicts
from basketry.llm.ngram_join import drop_near_copies, linked_groups, ngram_components, shingle_hashes
from tests.llm.helpers import SCHEMA, documents, edited, prose


def _brute_groups(sets: list[set], percent: int = 75) -> list[int]:
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def _family_texts() -> list[str | None]:
    texts: list[str | None] = []
    for family in range(6):
        base = prose(family, 60 + 40 * family)
        texts += [" ".join(edited(base, changes, 10 * family + changes)) for changes in range(6)]
    common = " ".join(prose(99, 30))
    texts += [common + " " + " ".join(prose(200 + k, 8 + k)) for k in range(8)]
    return texts + [texts[0], texts[0].upper(), "two words", "Two  WORDS", "", None, " \n", "one"]


def test_groups_match_all_pairs_for_any_block_size(spark):
    texts = _family_texts()
    sets = [set(shingle_hashes(t.encode() if t is not None else None).tolist()) for t in texts]
    expected = [(k + 1, len(s), g + 1) for k, (s, g) in enumerate(zip(sets, _brute_groups(sets)))]
    for block in (5000, 4):
        found = ngram_components(documents(spark, texts), block_sets=block)
        assert sorted(tuple(r)[:3] for r in found.collect()) == expected


def test_the_tree_finds_what_comparing_all_sets_finds():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 60, 80).astype(np.uint64)
    sets = [np.unique(np.concatenate([draw.permutation(base)[: 80 - k % 20], draw.integers(0, 1 << 60, k % 17).astype(np.uint64)])) for k in range(120)]
    assert linked_groups(sets, [len(s) for s in sets]) == _brute_groups([set(s.tolist()) for s in sets])


def test_one_document_of_each_group_stays(spark):
    text, other = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    rows = [(1, text, "en", "a", "x"), (1, text, "en", "a", "x"), (2, text + " end", "en", "a", "x"), (1, other, "en", "a", "x"),
            (None, other + " end", "en", "a", "x"), (7, None, None, None, None), (8, "", None, None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["text"]) == sorted([(1, text), (1, other)])
    assert kept.count() == 4 and kept.columns == ["doc_id", "text", "lang", "source", "note"]


def test_an_empty_table_has_no_groups(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_components(empty).count() == 0 and drop_near_copies(empty).count() == 0
    assert line_verdicts(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(30)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    labels = {r["node"]: r["component"] for r in found}
    assert len({labels[k] for k in range(41)}) == 1 and len({labels[100 + k] for k in range(30)}) == 1
    assert labels[0] != labels[100] and len(found) == len(labels) == 71


def test_similar_lines_stay_once_and_short_lines_always(spark):
    words = prose(3, 200)
    line = " ".join(words)
    near = line.replace(words[50], words[50].upper() + ",") + "!"
    texts = [f"{line}\nYes.\nonly here {' '.join(prose(4, 9))}", f"Yes.\n{near}", None, ""]
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert kept == {1: texts[0], 2: "Yes.", 3: None, 4: ""}


def test_lines_with_a_changed_word_are_similar_whatever_their_length_and_script(spark):
    # Invented lines; each pair differs in a word or a few characters.
    pairs = [
        ("the quick brown fox jumps over the lazy dog", "the quick brown fox leaps over the lazy dog"),
        ("subscribe to our weekly newsletter for more stories like this one", "subscribe to our monthly newsletter for more stories like this one"),
        ("read more here", "read more there"), ("share this", "Share this!"),
        ("本网站所有内容均受版权保护未经许可不得转载或使用", "本网站全部内容均受版权保护未经许可不得转载或使用"),
    ]
    first, second = ("\n".join(lines) for lines in zip(*pairs))
    other = "nothing in this sentence resembles what stands above"
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(spark, [first, f"{second}\n{other}"])).collect()}
    assert kept == {1: first, 2: other}
