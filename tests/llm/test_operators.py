"""Operators on documents and vectors against brute force, with small invented tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from twinledger.llm import ngram_join as joining
from twinledger.llm import spans
from twinledger.llm.boosting import boosted_scores
from twinledger.llm.language import language
from twinledger.llm.ngram_join import ngram_join, paired_blocks
from twinledger.llm.packing import WordEncoder, pack
from twinledger.llm.shards import row_bytes, shards, write_shards
from twinledger.llm.spans import without_repeats
from twinledger.llm.storage import stored
from twinledger.llm.vector_join import vector_join


def passage(seed: int, sentences: int = 8) -> str:
    """Invented sentences of nine words each."""
    rng = np.random.default_rng(seed)
    return " ".join(" ".join(f"w{n}" for n in rng.integers(0, 5000, 9)) + "." for _ in range(sentences))


def test_repeated_passages_stay_once(spark):
    shared = passage(1)
    rows = [(5, f"{passage(2)} {shared} {passage(3)}"), (2, f"{passage(4)}\n{shared}\n{passage(5)}"),
            (7, shared.upper()), (None, shared), (8, None), (9, ""), (10, passage(6)), (10, passage(6)),
            (11, "Yes. No. Yes. No."), (12, "Yes. No. Yes. No.")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_removed int")
    out = [(r["doc_id"], r["text"], r["n_removed"]) for r in without_repeats(docs).collect()]
    assert len(out) == len(rows)
    texts = dict((d, t) for d, t, _ in out)
    assert texts[2] == rows[1][1] and texts[10] == passage(6) and texts[12] == rows[9][1]
    assert texts[5].split() == f"{passage(2)} {passage(3)}".split()
    assert texts[7] == "" and texts[None] == "" and texts[8] is None and texts[9] == ""
    assert without_repeats(docs.limit(0)).count() == 0


def test_only_runs_that_occur_again_are_moved_with_their_places(spark, monkeypatch):
    written = {}

    def kept(df, name):
        written[name] = stored(df, name)
        return written[name]

    monkeypatch.setattr(spans, "stored", kept)
    rows = [(i, passage(20 + i)) for i in range(9)] + [(9, passage(20))]
    assert [r.doc_id for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
            if r.n_removed] == [9]
    assert {r["at"].doc for r in written["again"].collect()} == {0, 9}


def test_repeated_passages_are_found_inside_sentences(spark):
    def loose(seed: int, n: int) -> str:
        return passage(seed, 9).replace(".", "")[:6 * n].rsplit(" ", 1)[0]

    rows, shared = [], {}
    for i in range(20):
        shared[i] = passage(100 + i, 6).replace(".", "").split()[:33 + i]
        rows += [(i, f"{loose(200 + i, 30)} {' '.join(shared[i])} {loose(300 + i, 40)}."),
                 (50 + i, f"{loose(400 + i, 20)} {' '.join(shared[i])} {loose(500 + i, 35)}.")]
    alone = " ".join(passage(7, 3).replace(".", "").split()[:25]) + "."
    rows += [(30, f"{passage(8)} {alone} {passage(9)}"), (80, f"{passage(10)} {alone} {passage(11)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r for r in without_repeats(docs).collect()}
    texts = dict(rows)
    assert all(out[d]["text"] == texts[d] for d in texts if d < 50)
    for i, own in shared.items():
        before, after = texts[50 + i].split(" ".join(own))
        left = out[50 + i]["text"].split()
        assert left[:len(before.split())] == before.split() and left[-len(after.split()):] == after.split()
        assert len(left) - len(before.split()) - len(after.split()) <= 16
        assert out[50 + i]["n_removed"] == 1
    assert out[80]["text"].split() == f"{passage(10)} {passage(11)}".split()


def test_shards_fit_their_limit(spark):
    # one key holds a third of all rows, one row is over the limit, and a key and a size are null
    rows = [(i, 10) for i in range(400)] + [(7, 10)] * 200 + [(1000, 500), (None, 10), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, size long")
    out = shards(table, "doc_id", table["size"], limit=100).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"]) for r in out) == sorted(
        (d or -1, n or 0) for d, n in rows)
    sizes: dict[str, list[int]] = {}
    for r in out:
        sizes.setdefault(r["shard"], []).append(r["n_bytes"])
    assert all(sum(x) <= 100 or len(x) == 1 for x in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert shards(table.limit(0), "doc_id", table["size"]).count() == 0


def test_written_shards_hold_whole_rows(spark, scratch):
    # one key outgrows a shard, and most bytes are outside the text
    rows = [(7 if i % 3 else i, f"text {i}", "x" * (i % 50), [i, None], None if i % 2 else 1.5) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, more string, list array<int>, `a.b` double")
    write_shards(table, "doc_id", f"{scratch}/out", limit=1000)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(repr, back.select(*[f"`{c}`" for c in table.columns]).collect())) == sorted(
        map(repr, table.collect()))
    sizes = back.select(row_bytes(table).alias("n"), "shard").groupBy("shard").sum("n").collect()
    assert len(sizes) > 10 and all(r["shard"][0] == "s" and r["sum(n)"] <= 1000 for r in sizes)
    write_shards(table, "doc_id", f"{scratch}/one")
    assert spark.read.parquet(f"{scratch}/one").select("shard").distinct().collect() == [("s",)]


@pytest.mark.parametrize("limit", [None, 0])
def test_vector_links_match_brute_force(spark, limit):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] * (1 + i % 3) + rng.normal(size=16) * 0.25).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    if limit is not None:
        assert vector_join(table.limit(limit)).count() == 0
        return
    out = {r["vec_id"]: r for r in vector_join(table).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    reach = near.copy()
    while (reach != (wider := reach @ reach)).any():
        reach = wider
    assert near.sum() > 2 * len(rows)
    for i, (vec_id, _) in enumerate(rows):
        assert out[vec_id]["n_links"] == near[i].sum() - 1
        assert out[vec_id]["component_id"] == rows[int(reach[i].argmax())][0]
    assert all((out[v]["n_links"], out[v]["component_id"]) == (0, v) for v, _ in odd)


def test_near_copies_form_groups(spark):
    base = passage(20, 20)
    rows = [(4, base), (3, f"{base} one more"), (9, base.upper()), (1, passage(21)), (5, None), (6, " "), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["component_id"] for r in ngram_join(docs).collect()}
    assert out == {4: 3, 3: 3, 9: 3, 1: 1, 5: 5, 6: 6, None: None}
    assert ngram_join(docs.limit(0)).count() == 0


def test_packed_sequences_can_be_read_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [passage(30 + i, 5 + 40 * i) for i in range(12)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows = pack(docs, path).collect()
    assert pack(docs.limit(0), path).count() == 0
    wanted = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(path)(texts)]
    for d, ids in enumerate(wanted):
        own = sorted((r for r in rows if r["doc_id"] == d), key=lambda r: r["start"])
        assert [i for r in own for i in r["ids"]] == ids
    for number in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == number), key=lambda r: r["offset"]):
            assert r["offset"] == at and len(r["ids"]) == r["length"]
            at += r["length"]


def test_large_groups_are_cut_into_blocks(spark):
    # a group of one label, one with a common label and eleven others, and one without a common label
    rows = ([(1, i, 0) for i in range(100)] + [(2, i, 0 if i < 89 else i) for i in range(100)]
            + [(3, i, i) for i in range(60)])
    out = paired_blocks(spark.createDataFrame(rows, "group long, node long, label long"), 10).collect()
    cells: dict[tuple, set[int]] = {}
    for r in out:
        cells.setdefault((r["group"], *r["at"]), set()).add(r["node"])
    assert {k[0] for k in cells} == {2, 3} and max(map(len, cells.values())) < 45
    assert sum(r["group"] == 2 for r in out) < 350
    met = {(k[0], a, b) for k, own in cells.items() for a in own for b in own}
    assert all((g, a, b) in met for g, a, x in rows for h, b, y in rows if g == h and x != y)


def test_a_large_group_of_near_copies_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joining, "BLOCK", 16)
    rng, base = np.random.default_rng(5), passage(40, 12).split()
    rows = []
    for i in range(150):
        own = list(base)
        for k in rng.integers(0, len(own), i % 5):
            own[k] = f"new{i}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for _, t in rows]
    near = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    while (near != (wider := near @ near)).any():
        near = wider
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["component_id"] for r in ngram_join(docs).collect()}
    assert out == {i: int(near[i].argmax()) for i in range(len(rows))}


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([(i, t, x) for i in range(8) for t, x in (
        ("the cat and the dog", "en"), ("日本語の文章です", "ja"))], "doc_id long, text string, lang string")
    texts = ["👍🏽 🎉🎉", "１２３！？", "。、「」", "42 !", "", None, "the dog", "日本語 👍", "𠮷の文章"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["lang_pred"] for r in language(docs, labelled).collect()}
    assert [out[i] for i in range(len(texts))] == ["und"] * 6 + ["en", "ja", "ja"]


@pytest.mark.parametrize("distinct", [True, False])
def test_rare_labels_are_learned(spark, distinct):
    # eight rows of ones, in one case all with the same features
    for start in range(0, 24, 8):
        ones = [(1, [5.0 + (start + i) / 100 * distinct, 1.0]) for i in range(8)]
        rows = [(0, [i % 20 / 100, float(i // 20 % 2)]) for i in range(200)] + ones
        train = spark.createDataFrame(rows, "label int, features array<double>")
        out = boosted_scores(train, trees=5)(train.select("label", "features")).collect()
        assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in out)
