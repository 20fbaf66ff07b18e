"""The whole pipeline on made-up documents: what it packs is the text of the documents it keeps."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_tokens_are_those_of_the_kept_documents(spark, tmp_path):
    from tokenizers import Tokenizer

    draw = np.random.default_rng(6)
    common = "the of and to in a is that it was for on with as".split()
    words = common * 4 + ["".join(draw.choice(list("abcdeghilmnorstu"), 6)) for _ in range(400)]
    prose = lambda: ". ".join(" ".join(draw.choice(words, 12)).capitalize() for _ in range(12)) + "."
    texts = [prose() for _ in range(12)]
    near = texts[1].split(" ")
    near[70] = "changed"
    rows = [(k, t, "en", f"s{k % 3}" if k % 4 else None, len(t or "")) for k, t in enumerate([*texts, texts[0], " ".join(near), None, "", "too short"])]
    packed = corpus_pipeline.run(spark, _write(spark, tmp_path, rows)).collect()

    encode = Tokenizer.from_file(corpus_pipeline.default_tokenizer()).encode
    # Mixing may cut one document of each source after a word.
    starts = {k: [t[: word.end()] for word in re.finditer(r"\S+", t)] for k, t, *_ in rows if t}
    tokens = {k: [[*encode(t, add_special_tokens=False).ids, 1] for t in texts] for k, texts in starts.items()}
    sums = {k: {(len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for ids in every} for k, every in tokens.items()}
    assert packed and all((r["length"], r["ids_crc32"]) in sums[r["doc_id"]] and r["start"] == 0 for r in packed)
    assert sum(r["length"] == max(map(len, tokens[r["doc_id"]])) for r in packed) >= len(packed) - 4
    kept = {r["doc_id"] for r in packed}
    assert not kept & {14, 15, 16} and not {0, 12} <= kept and not {1, 13} <= kept
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in places.values():
        assert all(offset == sum(n for _, n in sorted(spans)[:k]) for k, (offset, _) in enumerate(sorted(spans)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tables_without_usable_documents_give_nothing(spark, tmp_path):
    for name, rows in (("empty", []), ("blank", [(1, None, None, None, None), (2, " \n", "en", "s", 2)])):
        assert corpus_pipeline.run(spark, _write(spark, tmp_path / name, rows)).collect() == []
