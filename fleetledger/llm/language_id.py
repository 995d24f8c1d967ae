"""Language identification with a linear-chain conditional random field over words.

Every word is labelled, so code-switched text is handled: a word's features
are its prefix, its suffix, its character n-grams and its entry in a hashed
lexicon; learned transitions tie neighbouring words.  Forward-backward gives
each word's probabilities, and a document's language is the one with the
highest expected share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.labelled import stratified_sample
from fleetledger.llm.textbytes import SPACE, RangeHash, byte_slices, owners, word_bounds

#: Weights of each feature family lie in a table of their own of this many rows.
GRAMS, AFFIXES, LEXICON = 1 << 15, 1 << 14, 1 << 17
#: Words are labelled in chains of at most this many words, side by side; the chains of one document are joined.
CHAIN = 48
#: Chains are joined once no probability that they pass on changes by more.
SETTLED = 1e-4
UNKNOWN = "und"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[SPACE] = 32


@dataclass
class Words:
    """Features of all words: n-gram rows (``gram_starts`` marks each word's first) and three single rows."""

    gram_rows: np.ndarray
    gram_starts: np.ndarray
    single_rows: np.ndarray
    document: np.ndarray


def word_features(data: np.ndarray, offsets: np.ndarray) -> Words:
    # A blank before each document, and one at the end, keeps n-grams within documents.
    text = np.append(np.insert(LOWER[data], offsets[:-1], 32), np.uint8([32, 32]))
    offsets = offsets + np.arange(len(offsets))
    starts, ends = word_bounds(text[:-2], offsets)
    sizes = ends - starts
    code = text.astype(np.uint32)
    grams = (code[:-2] * 0x9E3779B1 + code[1:-1] * 0x85EBCA77 + code[2:] * 0xC2B2AE3D).astype(np.uint32)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else np.zeros(0, np.int64)
    inside = np.zeros(len(text), bool)
    inside[:-2] = text[:-2] != 32
    rows = grams[np.flatnonzero(inside[1:-1])]
    hashed = RangeHash(text)
    short = np.minimum(sizes, 3)
    singles = np.stack([
        GRAMS + (hashed(starts, starts + short) % np.uint64(AFFIXES)).astype(np.int64),
        GRAMS + AFFIXES + (hashed(ends - short, ends) % np.uint64(AFFIXES)).astype(np.int64),
        GRAMS + 2 * AFFIXES + (hashed(starts, ends) % np.uint64(LEXICON)).astype(np.int64)])
    return Words(rows, first, singles, owners(offsets, starts))


@dataclass
class WordChain:
    """Feature weights and transition scores for the known languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        if not len(words.document):
            return np.zeros((0, len(self.languages)), np.float32)
        out = np.add.reduceat(self.weights[words.gram_rows], words.gram_starts)
        for rows in words.single_rows:
            out += self.weights[rows]
        return out

    def messages(self, scores: np.ndarray, real: np.ndarray, joined: np.ndarray | None = None) -> tuple:
        """Forward-backward on chains side by side.

        ``scores`` is (place, chain, language) and ``real`` marks the places
        that hold a word, from the left.  ``joined`` marks chains that go on
        where the one before, a full one, ended.  Chains pass each other what
        they know until that changes no more, so long texts are labelled as
        one chain.  Returns local scores, forward and backward messages.
        """
        local = np.exp(scores - scores.max(2, keepdims=True))
        step = np.exp(self.transitions)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        later = np.flatnonzero(joined) if joined is not None else np.zeros(0, np.int64)
        entry = np.full(local.shape[1:], 1 / local.shape[2], local.dtype)
        leave = entry.copy()
        while True:
            ahead[0] = entry * local[0]
            ahead[0] /= ahead[0].sum(1, keepdims=True)
            for t in range(1, len(local)):
                ahead[t] = (ahead[t - 1] @ step) * local[t]
                ahead[t] /= ahead[t].sum(1, keepdims=True)
            behind[-1] = leave
            for t in range(len(local) - 2, -1, -1):
                back = (behind[t + 1] * local[t + 1]) @ step.T
                behind[t] = np.where(real[t + 1][:, None], back / back.sum(1, keepdims=True), 1)
            if not len(later):
                return local, ahead, behind
            known = ahead[-1][later - 1] @ step
            follows = (behind[0][later] * local[0][later]) @ step.T
            known /= known.sum(1, keepdims=True)
            follows /= follows.sum(1, keepdims=True)
            change = max(np.abs(known - entry[later]).max(), np.abs(follows - leave[later - 1]).max())
            if change < SETTLED:
                return local, ahead, behind
            entry[later], leave[later - 1] = known, follows

    def marginals(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Each word's probabilities."""
        found = ahead * behind
        return found / found.sum(2, keepdims=True)

    def expected_pairs(self, local: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Summed probabilities of neighbouring labels in full chains."""
        step = np.exp(self.transitions)
        pairs = np.zeros_like(step)
        for t in range(1, len(local)):
            joint = ahead[t - 1][:, :, None] * step * (local[t] * behind[t])[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        return pairs

    def document_shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Expected share of each document's words in each language (all 0 without words)."""
        n, languages = len(offsets) - 1, len(self.languages)
        words = word_features(data, offsets)
        shares = np.zeros((n, languages))
        if not len(words.document) or not languages:
            return shares
        place, chain, chains = chain_places(words.document, n)
        scores = np.zeros((CHAIN, chains, languages), np.float32)
        scores[place, chain] = self.emissions(words)
        real = np.zeros((CHAIN, chains), bool)
        real[place, chain] = True
        joined = np.zeros(chains, bool)
        joined[chain[1:][(words.document[1:] == words.document[:-1]) & (place[1:] == 0)]] = True
        found = self.marginals(*self.messages(scores, real, joined)[1:])[place, chain]
        count = np.bincount(words.document, minlength=n)
        for k in range(languages):
            shares[:, k] = np.bincount(words.document, found[:, k], n) / np.maximum(1, count)
        return shares


def chain_places(document: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place within its chain and chain number of every word; documents start new chains."""
    count = np.bincount(document, minlength=n)
    first = np.cumsum(count) - count
    within = np.arange(len(document)) - first[document]
    chains = -(-count // CHAIN)
    return within % CHAIN, (np.cumsum(chains) - chains)[document] + within // CHAIN, int(chains.sum())


def switched_texts(texts: list[bytes], labels: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fitting text that changes language: runs of 4 to 60 words from all texts in random order."""
    rng, runs = np.random.default_rng(seed), []
    for text, label in zip(texts, labels):
        words = text.split()
        at = 0
        while at < len(words):
            size = int(rng.integers(4, 60))
            runs.append((b" ".join(words[at:at + size]), int(label), len(words[at:at + size])))
            at += size
    order = rng.permutation(len(runs))
    data = np.frombuffer(b" ".join(runs[i][0] for i in order), np.uint8)
    return data, np.array([0, len(data)]), np.repeat([runs[i][1] for i in order], [runs[i][2] for i in order])


def fit_chain(texts: list[bytes], labels: list[str], epochs: int = 6, rate: float = 0.3, batch: int = 64) -> WordChain:
    """Maximise the likelihood of the true labels by adaptive gradient steps."""
    languages = sorted(set(labels))
    model = WordChain(languages, np.zeros((GRAMS + 2 * AFFIXES + LEXICON, len(languages)), np.float32),
                      np.zeros((len(languages), len(languages)), np.float32))
    if not languages:
        return model
    data, offsets, truth = switched_texts(texts, np.array([languages.index(x) for x in labels]))
    words = word_features(data, offsets)
    squares, turn_squares = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1e-2)
    rng, size = np.random.default_rng(12), CHAIN * batch
    ends = np.append(words.gram_starts, len(words.gram_rows))
    for _ in range(epochs):
        for at in rng.permutation(np.arange(0, len(truth) - CHAIN + 1, size)):
            n = min(size, len(truth) - at) // CHAIN * CHAIN
            span = slice(at, at + n)
            part = Words(words.gram_rows[ends[at]:ends[at + n]], ends[at:at + n] - ends[at],
                         words.single_rows[:, span], words.document[span])
            scores = model.emissions(part).reshape(-1, CHAIN, len(languages)).swapaxes(0, 1)
            local, ahead, behind = model.messages(scores, np.ones(scores.shape[:2], bool))
            found, pairs = model.marginals(ahead, behind), model.expected_pairs(local, ahead, behind)
            error = found.swapaxes(0, 1).reshape(n, -1)
            error[np.arange(n), truth[span]] -= 1
            error /= CHAIN
            rows = np.concatenate([part.gram_rows, *part.single_rows])
            errors = np.concatenate([np.repeat(error, np.diff(ends[at:at + n + 1]), 0), error, error, error])
            used, where = np.unique(rows, return_inverse=True)
            grad = np.stack([np.bincount(where, errors[:, k], len(used)) for k in range(len(languages))], 1)
            squares[used] += grad * grad
            model.weights[used] -= rate * grad / np.sqrt(squares[used])
            pair_truth = truth[span].reshape(-1, CHAIN)
            np.subtract.at(pairs, (pair_truth[:, :-1].ravel(), pair_truth[:, 1:].ravel()), 1)
            pairs /= CHAIN * batch
            turn_squares += pairs * pairs
            model.transitions -= rate * pairs / np.sqrt(turn_squares)
    return model


def learn_languages(docs: DataFrame, per_language: int = 250) -> WordChain:
    """Fit on about ``per_language`` whole documents of each non-null ``lang``."""
    sample, _ = stratified_sample(docs.select("doc_id", "lang", "text").where("text is not null"), "lang", per_language)
    rows = sample.select("lang", "text").orderBy("lang", "text").collect()
    return fit_chain([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def identify_language(model: WordChain, text: str = "text") -> Column:
    """Struct of ``lang_pred`` and ``score`` (expected share of its words) for each whole text.

    A null text, or one without any letter, is ``und`` with score 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        shares = np.concatenate([np.zeros((0, len(model.languages))),
                                 *(model.document_shares(data, offsets) for _, data, offsets in byte_slices(texts))])
        if not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))],
                                              names=["lang_pred", "score"])
        best = shares.argmax(1)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[best], pa.string()),
                                           pa.array(shares.max(1).clip(0, 1))], names=["lang_pred", "score"])

    found = F.arrow_udf(predict, "lang_pred string, score double")(text)
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(nothing)
