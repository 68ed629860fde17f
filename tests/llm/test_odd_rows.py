"""Clashing column names, text ids and repeated ids in the corpus operators and pipeline stages."""

from __future__ import annotations

import hashlib

import pytest

from matweave.llm import chat, line_runs, mixing, repeats
from matweave.llm.tokens import Encoder

HELPERS = ["_id", "_body", "_source", "_score", "_size", "_row", "_lines", "_removed", "_copies", "_key", "others", "row", "score"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with a column for each name that an operator might use itself."""
    say = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    texts = [say("a", 40), say("b", 30) + "\n" + say("c", 20), say("d", 9) + "\n" + say("c", 20), say("a", 40), None, ""]
    rows = [(i, t, f"s{i % 2}", len(t or ""), *(f"{h} {i}" for h in HELPERS)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", "n_chars", *HELPERS])


def test_stages_keep_columns_of_any_name(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, 0, 1), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[h] == f"{h} {r['doc_id']}" for r in rows for h in HELPERS), name


def test_operators_replace_only_their_own_columns(docs):
    for found, new in (
        (line_runs.without_repeated_runs(docs), {"_lines", "_removed"}),
        (mixing.mixed(docs), {"_size", "_source_size", "_target", "_copies"}),
    ):
        assert sorted(found.columns) == sorted({*docs.columns, *new})
        for r in found.collect():
            assert all(r[h] == f"{h} {r['doc_id']}" for h in HELPERS if h not in new)
            assert all(not isinstance(r[h], str) for h in new)


def test_conversations_with_text_ids(spark):
    turns = [("x-1", 0, "user", "q"), ("x-1", 1, "assistant", "a"), ("x-2", 0, "user", "é"), (None, 0, "user", "z")]
    rows = {r["conv_id"]: r for r in chat.format_report(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()}
    assert {k: r["n_turns"] for k, r in rows.items()} == {"x-1": 2, "x-2": 1, None: 1}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert rows["x-1"]["turns_sha256"] == digest("user\nq\nassistant\na\n") and rows["x-1"]["loss_sha256"] == digest("a")
    assert rows["x-1"]["loss_chars"] == 1 and rows["x-2"]["loss_sha256"] == digest("")
    template = "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    assert rows["x-1"]["formatted_chars"] == len(template)


def test_passages_of_texts_with_one_id_and_size(spark):
    shared = " ".join(f"p{i:02}" for i in range(25))
    rows = [(1, shared), (2, shared + " a b"), (2, " ".join(f"q{i:02}" for i in range(25)) + " a b")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"], r["text"]) for r in found) == [(1, 0, shared), (2, 0, rows[2][1]), (2, 25, "a b")]


def test_encoder_remembers_and_forgets(tokenizer_path):
    """Made-up words with capitals, accents, punctuation and a special token's string, over many small batches."""
    encoder = Encoder(tokenizer_path, remember=20)
    endings = ["", ".", ",***", "'s", "É", "é!", "ß?", "Σ.", "İ", "9", "»a».", "<|endoftext|>", "ﬁ", "́x", " y"]
    for n in range(12):
        texts = [" ".join(f"Wo{chr(97 + (n + k) % 7)}{e}" for e in endings) + "\n\tthe end " * k for k in range(4)] + [""]
        ids, counts = encoder.encode([t.encode() for t in texts])
        want = encoder._encode(texts)
        assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


@pytest.fixture(scope="module")
def tokenizer_path():
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
