"""Classifiers that learn from whole texts and label long ones as one chain; all texts are invented for the test."""

import numpy as np

from fleetledger.llm.language_id import AFFIXES, CHAIN, GRAMS, LEXICON, WordChain, learn_languages, word_features
from fleetledger.llm.quality_classifier import learn_quality


def bytes_of(texts):
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], np.cumsum([len(d) for d in data])])


def test_quality_learns_from_the_ends_of_texts(spark):
    rng = np.random.default_rng(5)
    words = np.array("the order left its depot early and came to town by noon".split())

    def text(bad):
        start = " ".join(rng.choice(words, 700))
        return start + (" $$ win ## $$ ##" * 40 if bad else " " + " ".join(rng.choice(words, 120)))

    rows = [(i, text(i % 2 == 0), i % 2) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    scores = learn_quality(docs, labels).score(*bytes_of([text(True), text(False), text(True), text(False)]))
    assert max(scores[0], scores[2]) < 0.5 < min(scores[1], scores[3])


def test_languages_learn_from_the_ends_of_texts(spark):
    shared = "123 456 789 " * 250
    rows = [(i, shared + ("ola kato miru " if i % 2 else "brenk stoft wulg ") * 60, "ab"[i % 2]) for i in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    shares = model.document_shares(*bytes_of(["stoft brenk", "miru ola"]))
    assert [model.languages[k] for k in shares.argmax(1)] == ["a", "b"]


def test_long_texts_are_one_chain():
    """Against forward-backward over all words of a text in one plain loop."""
    rng = np.random.default_rng(6)
    model = WordChain(["a", "b", "c"], rng.normal(0, 0.3, (GRAMS + 2 * AFFIXES + LEXICON, 3)).astype(np.float32),
                      (np.eye(3) * 3).astype(np.float32))
    texts = [" ".join(f"w{rng.integers(99)}" for _ in range(n)) for n in (CHAIN * 3 + 7, 1, CHAIN, CHAIN * 2, 0, 5)]
    found = model.document_shares(*bytes_of([t + " " for t in texts]))
    step = np.exp(model.transitions.astype(float))
    for text, shares in zip(texts, found):
        if not text:
            assert not shares.any()
            continue
        local = np.exp(model.emissions(word_features(*bytes_of([text]))).astype(float))
        ahead, behind = [local[0]], [np.ones(3)]
        for scores in local[1:]:
            ahead.append((ahead[-1] / ahead[-1].sum()) @ step * scores)
        for scores in local[:0:-1]:
            behind.append(step @ (behind[-1] / behind[-1].sum() * scores))
        both = np.array(ahead) * np.array(behind[::-1])
        assert np.allclose((both / both.sum(1, keepdims=True)).mean(0), shares, atol=1e-3)
