"""Token alignment against a plain restatement with each tokenizer's own library; all texts are made up for the test."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

import fleetledger.llm.token_alignment as op

SCHEMA = "doc_id long, text string, chunk string, a int"
FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def made_up_texts():
    rng = random.Random(4)
    words = "the quick, brown fox's 12 3456 jumped. naïve été 漢字 😀 <|endoftext|> </s> <0x41> ünder_score \t \n\n".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return texts + [None, "", " ", "a ▁ b", "   x   ", "a\r\nb\x00c", "=" * 3000 + "-" * 77, "x" * 20000, "word " * 5000]


def expected(texts):
    first = Tokenizer.from_file(paths()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    with open(paths()[0], encoding="utf-8") as file:
        entries = op.byte_level_entries(json.load(file))
    grouped = []
    for text in texts:
        want, groups = (" " + (text or "")).encode(), []
        sides = [[(i, entries[i]) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids],
                 [(i, op.piece_bytes(second.id_to_piece(i))) for i in second.encode(text or "")]]
        if text and all(b"".join(b for _, b in side) == want for side in sides):
            places = []
            for side in sides:
                at, ends = 0, {}
                for i, token in side:
                    at += len(token)
                    ends[at] = i
                places.append(ends)
            cuts = sorted(places[0].keys() & places[1].keys())
            for low, high in zip([0, *cuts], cuts):
                groups.append([[i for at, i in side.items() if low < at <= high] for side in places])
        grouped.append(groups)
    linked = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in grouped]
    held = Counter(pair for doc in linked for pair in doc)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for groups, pairs in zip(grouped, linked):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(pairs.values()),
               sum(n for p, n in pairs.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in pairs.items()),
               written and hashlib.sha256(written.encode()).hexdigest())


@pytest.mark.parametrize("sizes", [(1 << 21, 1 << 24), (200, 2000)])
def test_alignment_matches_both_libraries(spark, sizes):
    texts = made_up_texts()
    texts.append(texts[0])
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found, pairs = op.align_tokenizers(docs, *paths(), *sizes)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    rows = {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()}
    assert [rows[i] for i in range(len(texts))] == list(expected(texts))
    assert pairs.where("best").count() >= pairs.select("a").distinct().count() == pairs.groupBy("a").count().count() > 0


def test_no_documents(spark):
    found, pairs = op.align_tokenizers(spark.createDataFrame([], SCHEMA), *paths())
    assert found.count() == 0 and pairs.count() == 0
