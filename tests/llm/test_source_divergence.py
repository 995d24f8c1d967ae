"""Source distances against a plain restatement on Python integers; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import fleetledger.llm.source_divergence as op

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def expected(rows, min_documents, most):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        whole = sum((c for (name, _), c in counts.items() if name == lang), Counter())

        def share(counter, term):
            return 1 + 10**9 * (counter[term] + 2) // (sum(counter[t] for t in kept) + 2 * len(kept))

        def apart(other, term):
            p, q = share(own, term), share(other, term)
            return (p - q) ** 2 // (p + q)

        pairs = [(-sum(apart(other, t) for t in kept), name[1].encode()) for name, other in counts.items()
                 if name[0] == lang and name[1] != source]
        terms = [(-apart(whole, t), t.encode()) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
            found += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(3)
    terms = ["the", "The", "a1b", "ÉTÉ", "été", "naïve", "x-y", "漢字", "z"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rng.choice(terms[rng.randrange(5):]) for _ in range(rng.randrange(30))),
             rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", None, "", "ß"]), 1, "x") for i in range(150)]
    rows += [(900, None, "en", "no text", 1, "x"), (901, "12 34", "xx", "s1", 1, "x"), (902, "rare", "xx", "s2", 1, "x")]
    return rows + [(903, "long " * 50000, "en", "s1", 1, "x"), rows[0], (None, "the z", "en", "s1", 1, "x")]


def test_distances_match_plain_integers_for_any_cell_size(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = expected(rows, 4, 5)
    assert sorted(map(tuple, op.audit_sources(docs, 4, 5).collect())) == wanted
    monkeypatch.setattr(op, "GROUP_BLOCK", 2)
    monkeypatch.setattr(op, "TERM_BLOCK", 3)
    assert sorted(map(tuple, op.audit_sources(docs.repartition(7), 4, 5).collect())) == wanted


def test_no_documents(spark):
    assert op.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
