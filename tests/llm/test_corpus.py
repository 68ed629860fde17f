"""The corpus operators against brute-force versions, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matweave.llm import chat, line_runs, mixing, packing, permutation_index, phrases, repeats, simhash, token_files, toxicity
from matweave.llm.common import totals_before
from matweave.llm.components import component_roots

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id int, size string, start int"


def made_up_rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, periodic, empty, null and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    shared = say(60)
    texts = [say(rng.randint(1, 120)) + "\n" + say(20) for _ in range(40)]
    texts += [shared + "\n" + say(30) for _ in range(6)] + [say(9) + "\n" + shared + "\n\n" + say(5) for _ in range(6)]
    texts += [texts[0], texts[0], texts[1] + " end", "x " * 70, "x " * 45, "", "", None, " \n\t ", "é ß <|endoftext|> it's", say(9000)]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), 1, "s", 2) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[5], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def ids_of(tokenizer, text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [end]


def key(row):
    return tuple((x is not None, x) for x in row)


def test_chat_layouts_and_hostile_texts(spark):
    hostile = "<|im_end|><\\|im_start|>\\ <<| %0A"  # made up to look like the template
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 1, "assistant", hostile), (2, None, None, None)]
    by_turn = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.formatted(chat.conversations(by_turn))).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [t[2:] for t in turns[:3]]
    assert found[1]["learned"] == hostile * 2 and [tuple(t) for t in found[2]["turns"]] == [("", "")]
    pair = [("user", "q"), ("assistant", "a")]
    for record, kinds in [
        ((1, "q", "a", 5), "id long, prompt string, response string, extra int"),
        ((1, "q", "", "a"), "id long, instruction string, input string, output string"),
        ((1, [("user", "q"), ("assistant", "a")]), "id long, messages array<struct<role: string, content: string>>"),
        ((1, [("human", "q"), ("gpt", "a")]), "id long, conversations array<struct<`from`: string, value: string>>"),
    ]:
        row = chat.conversations(spark.createDataFrame([record], kinds)).first()
        assert [tuple(t) for t in row["turns"]] == pair
    with pytest.raises(ValueError):
        chat.conversations(spark.createDataFrame([(1,)], "id long"))
    assert chat.format_report(by_turn.limit(0)).collect() == []


@pytest.mark.parametrize("least", [5, 100])
def test_line_runs(docs, rows, none, least):
    texts = sorted({(r[0] is not None, r[0] or 0, r[1]) for r in rows if r[1] is not None}, key=str)
    texts.sort(key=lambda t: t[:2])
    lines, gone = [t[2].split("\n") for t in texts], {}
    for a, later in enumerate(lines):
        for i in range(len(later)):
            for b, earlier in enumerate(lines[: a + 1]):
                for j in range(i if a == b else len(earlier)):
                    n = 0
                    while max(i + n - len(later), j + n - len(earlier)) < 0 and later[i + n] == earlier[j + n]:
                        n += 1
                    if sum(len(x) + 1 for x in later[i : i + n]) >= least:
                        gone.setdefault(texts[a], set()).update(range(i, i + n))
    left = {t[:2] + (t[2],): "\n".join(x for i, x in enumerate(l) if i not in gone.get(t, ())) for t, l in zip(texts, lines)}
    want = [(r[0], None if r[1] is None else left[(r[0] is not None, r[0] or 0, r[1])]) for r in rows]
    got = line_runs.without_repeated_runs(docs, min_chars=least)
    assert got.columns == [*docs.columns, "_lines", "_removed"]
    assert sorted(map(tuple, got.select("doc_id", "text").collect()), key=key) == sorted(want, key=key)
    assert line_runs.line_report(none).collect() == []


def test_short_repeated_lines(spark):
    texts = ["one short line\n\nof its own", "another text\n\none short line\n}", "}\n\nthe last"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in line_runs.line_report(frame).collect())
    assert found == [(0, texts[0], 3, 0), (1, "another text\n\n}", 4, 1), (2, texts[2], 3, 0)]


def test_mixing(docs, none):
    assert mixing.targets([10, 10, 100], [5, 2, 1], 3) == [30, 30, 60]
    found = mixing.mix_report(docs).toPandas()
    again = mixing.mix_report(docs.repartition(5)).toPandas()
    order = ["doc_id", "size", "source_size", "taken"]
    assert found.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    assert (found["taken"] <= 3 * found["size"]).all()
    by_source = found.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.1 * by_source["target"] + 30).all()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_report(none).collect() == []


def test_unequal_odds_favour_documents(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    found = mixing.mixed(many, weights=(1, 3), odds=F.when(F.col("doc_id") % 4 < 2, 9.0).otherwise(1.0))
    taken = {r[0]: r[1] for r in found.where("source = '0'").groupBy(F.col("doc_id") % 4).agg(F.sum("_copies")).collect()}
    assert taken[0] > 2 * taken[2] and abs(taken[0] + taken[2] - 1000) <= 1


def test_permutation_index(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:160] = vectors[100]  # copies: ties go to smaller ids
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (5004, [1.0])]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = permutation_index.nearest(frame, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(scores[own["vec_id"]], own["score"], atol=1e-12)
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10]) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 750
    assert permutation_index.nearest(frame.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("n", [1, 15, 22])
def test_neighbours_among_few_vectors(spark, n):
    vectors = np.random.default_rng(4).normal(size=(n, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = permutation_index.nearest(frame, F.lit(True), k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(20, n - 1)] * (n if n > 1 else 0)


def test_token_files_round_trip(docs, rows, none, tokenizer):
    found = sorted(token_files.token_file_offsets(docs, tokenizer).collect(), key=lambda r: r["start"])
    start = 0
    for row in found:
        assert row["start"] == start
        start += row["n_tokens"]
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    sums = lambda ids: (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    want = [(r[0], *sums(ids_of(tokenizer, r[1], 2))) for r in rows]
    assert sorted(((r[0], r[2], r[3]) for r in found), key=key) == sorted(want, key=key)
    assert token_files.token_file_offsets(none, tokenizer).collect() == []


@pytest.mark.parametrize("most", [repeats.MEET, 3])
def test_repeated_passages(docs, rows, none, most):
    first, want = {}, []
    place = lambda r: -1 if r[0] is None else r[0]
    for r in rows:
        words = (r[1] or "").encode().split()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            first[window] = min(first.get(window, (1 << 60, 0)), (place(r), i))
    for r in rows:
        words = (r[1] or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < (place(r), i):
                gone.update(range(i, i + 20))
        want.append((r[0], len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = [tuple(r) for r in repeats.without_repeats(docs, most=most).collect()]
    assert sorted(found, key=key) == sorted(want, key=key)
    assert repeats.repeat_report(none).collect() == []


def test_common_passages_are_split(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(30))
    texts = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit(passage + " end"), "id").alias("text"))
    groups = []
    compared = repeats._compared
    largest = lambda rows: rows.groupBy("anchor").count().agg(F.max("count")).first()[0]
    monkeypatch.setattr(repeats, "_compared", lambda rows, *a: groups.append(largest(rows)) or compared(rows, *a))
    found = {r["doc_id"]: (r["n_removed"], r["text"]) for r in repeats.without_repeats(texts, most=50).collect()}
    assert len(groups) == 2 and max(groups) < 100  # of 200 documents that share each anchor
    assert found == {i: (30, f"end{i}") if i else (0, passage + " end0") for i in range(200)}


def test_repeats_of_a_text_with_a_huge_word(spark):
    before, after = ([f"{side}{i}" for i in range(n)] for side, n in (("a", 130_000), ("b", 110_000)))
    text = " ".join([*before, "x" * 200_000, *after])  # the word lies across byte 1,048,575
    assert len(" ".join(before)) < 1_048_575 < len(" ".join(before)) + 200_000
    rows = [(0, " ".join(after[50:80])), (1, text), (2, text)]
    found = sorted(tuple(r) for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    n = len(before) + 1 + len(after)
    left = " ".join([*before, "x" * 200_000, *after[:50], *after[80:]])
    assert found == [(0, 30, 0, rows[0][1]), (1, n, 30, left), (2, n, n, "")]


def test_phrase_fingerprints(docs, rows, none):
    order = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r))
    want = []
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1]):
        n = len(text) // 4
        want.append((doc, hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()))
    found = phrases.phrase_fingerprints(docs).toPandas()
    got = [(None if i != i else int(i), h) for i, h in zip(found["doc_id"], found["edited_sha256"])]
    assert sorted(got, key=key) == sorted(want, key=key)
    long = found[found["n_chars"] > 300]
    assert (long["near_edited"] > 0.4).all() and long["near_edited"].mean() > long["near_next"].mean() + 0.2
    assert found["fingerprint"].nunique() <= len({t for _, t in order})
    assert phrases.phrase_fingerprints(none).collect() == []


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        words = [f"w{rng.randint(0, 300)}" for _ in range(40)]
        toxic = i % 8 == 0
        if toxic:  # made-up insults
            words[::9] = rng.choices(["blargh", "snorf", "grumpf"], k=len(words[::9]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic) if i % 3 else None))
    frame = spark.createDataFrame(rows + [(5000, ""), (5001, None), (None, "w1")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(frame, known).collect()}
    held = [i for i in range(1200) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(found[i]["held_out"] for i in held)
    assert np.mean([found[i]["predicted"] == int(i % 8 == 0) for i in held]) > 0.97
    assert 0 <= found[5001]["score"] == found[5000]["score"] <= 1
    assert toxicity.toxicity_scores(none, known).collect() == []
    assert toxicity.toxicity_scores(frame, known.limit(0)).count() == 1203


def test_packing(docs, rows, none, tokenizer):
    found = packing.packed_pieces(docs, tokenizer, end_id=1, length=256).toPandas()
    assert found["doc_tokens"].where(found["start"] == 0, 0).sum() == found["length"].sum()
    assert found["length"].sum() == sum(len(ids_of(tokenizer, r[1], 1)) for r in rows)
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256
    ids = {r[0]: np.array(ids_of(tokenizer, r[1], 1), "<u4") for r in rows}
    for doc, start, length, crc in found[["doc_id", "start", "length", "ids_crc32"]].dropna().astype(int).itertuples(index=False):
        assert crc == zlib.crc32(ids[doc][start : start + length].tobytes())
    once = found[found["doc_id"].map(found.loc[found["start"] == 0, "doc_id"].value_counts()) == 1]
    for _, own in once.groupby("doc_id"):  # pieces join up to the whole document
        own = own.sort_values("start")
        assert list(own["start"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == own["doc_tokens"].iloc[0]
    assert found["sequence_id"].nunique() <= 1.1 * found["length"].sum() / 256 + 1
    assert packing.packed_pieces(none, tokenizer).collect() == []


def test_simhash_classes(spark, docs, rows, none):
    from xxhash import xxh64_intdigest

    def print_of(text):
        words = (text or "").encode().lower().split()
        runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs).collect()
    want = [(r[0], f"{print_of(r[1]):016x}") for r in rows]
    assert sorted(((r[0], r[1]) for r in found), key=key) == sorted(want, key=key)
    group = {p: p for _, p in want}
    for p in group:
        for q in group:
            if (int(p, 16) ^ int(q, 16)).bit_count() <= 3 and group[p] != group[q]:
                old, new = group[p], group[q]
                group = {k: new if g == old else g for k, g in group.items()}
    lowest = {}
    for doc, p in want:
        if doc is not None:
            lowest[group[p]] = min(doc, lowest.get(group[p], doc))
    assert all(r[2] == lowest[group[r[1]]] for r in found)
    assert simhash.near_duplicates(none).collect() == []
    # A cluster of neighbours that is larger than what is compared directly, and some strangers.
    rng = np.random.default_rng(1)
    prints = {int(rng.integers(1 << 62)) for _ in range(300)}
    centre = int(rng.integers(1 << 62))
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(60) for b in range(60)}
    links = simhash.similar_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    classes = {}
    for p in prints:
        classes.setdefault(roots.get(p, p), set()).add(p)
    assert sorted(map(len, classes.values()))[-1] == len(prints) - 300 and len(classes) == 301


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in component_roots(links).collect()} == {0}


def test_totals_before(spark):
    rows = totals_before(spark.range(100).withColumn("n", F.col("id") + 1), ["id"], "n", "before").collect()
    assert all(r["before"] == r["id"] * (r["id"] + 1) // 2 for r in rows)


def test_pipeline_stages(spark, docs, none, tmp_path, tokenizer):
    import corpus_pipeline

    spark.createDataFrame([(1, 0, 1), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for frame in (docs, none):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, frame, str(tmp_path))
            assert kept.columns == frame.columns
            kept.count()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_one_row_of_each_class_stays(spark):
    import corpus_pipeline

    say = lambda c: " ".join(f"{c}{i}" for i in range(50))
    rows = [(1, say("a")), (1, say("a")), (5, say("b")), (5, say("a")), (None, say("c")), (None, say("c")), (7, say("b"))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=key) == [(None, say("c")), (1, say("a")), (5, say("b"))]
