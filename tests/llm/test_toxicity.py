"""Reading disguised words, and scoring toxicity on made-up texts with odd rows."""

import random

import numpy as np
import pytest

from lockstep.llm import toxicity

# Made-up insults, so that no real ones are needed.
INSULTS = ["grobnik", "plonter", "snivock"]


@pytest.fixture()
def corpus(prose):
    rng = random.Random(2)
    texts = []
    for i in range(1200):
        words = prose(i, rng.randint(20, 80)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words) + ".")
    return texts


def letters_of(texts):
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    return toxicity.letter_costs(toxicity.count_letters(data).astype(float))


def test_letter_costs_are_probabilities(corpus):
    costs = letters_of(corpus).reshape(-1, toxicity.N_CLASSES)
    assert np.allclose(np.exp(-costs.astype(float)).sum(1), 1, atol=1e-3)


@pytest.mark.parametrize("shown", ["gr0bn1k", "g r o b n i k", "g.r.o.b.n.i.k", "grooobnik", "GROBN!K$$$", "g r 0 b n ! k", "gr*bnik"])
def test_disguised_words_are_read(corpus, shown):
    text = f"kalo {shown} miru, lovi.".encode()
    data = np.frombuffer(text, np.uint8)
    words, starts, ends, rows = toxicity.restored_words(data, np.array([0, len(data)]), toxicity.Decoder(letters_of(corpus)))
    assert sorted(words[a:b].tobytes() for a, b in zip(starts, ends)) == [b"grobnik", b"kalo", b"lovi", b"miru"] and not rows.any()


def test_plain_words_are_left_alone():
    data = np.frombuffer("Well-known words, in plain prose. A tall é letter; e.g. none".encode(), np.uint8)
    assert not len(toxicity.disguised(data, np.array([0, len(data)]))[0])


def test_decoding_finds_the_cheapest_reading(corpus):
    """Against all readings of short words."""
    costs = letters_of(corpus)
    decoder = toxicity.Decoder(costs)

    def price(codes):
        total, state = 0.0, 0
        for code in [*codes, 0]:
            total += costs[state * toxicity.N_CLASSES + code] if code or state else 0
            state = (state * toxicity.N_CLASSES + code) % toxicity.CONTEXTS if code else 0
        return total

    for word in (b"k1l0", b"m!r", b"t3$a", b"1a$"):
        readings = [((), "", 0.0)]
        for byte in word:
            options = toxicity.READINGS.get(chr(byte)) or ((toxicity.CODE[byte], byte, 0.0),)
            longer = [((*c, code), s + chr(shown), x + cost) for c, s, x in readings for code, shown, cost in options]
            readings = longer + ([(c, s, x + toxicity.DROP) for c, s, x in readings] if chr(byte) in toxicity.LOOKALIKES else [])
        best = min(readings, key=lambda r: r[2] + price(r[0]))
        assert decoder.read(word).decode() == " ".join(best[1].split())


def test_held_out_toxic_texts_are_caught_also_in_disguise(spark, corpus, prose):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(corpus)], "doc_id long, text string, score double")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    model = toxicity.fit(docs.filter("doc_id % 5 > 0"), labels)
    held = [r.score for r in toxicity.score(docs.filter("doc_id % 5 = 0").orderBy("doc_id"), model).collect()]
    assert all((s >= 0.3) == (i % 4 == 0) for i, s in enumerate(held))
    odd = [(1, None), (2, ""), (3, " \n"), (4, prose(1, 50) + " pl0nter and s n i v o c k"), (5, prose(2, 200_000)), (None, "!!! $$$ 123"), (6, "a" * 100_000), (6, "a" * 100_000)]
    rows = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert rows[4] >= 0.3 and all(0 <= s < 0.3 for i, s in rows.items() if i != 4)
    restored = toxicity.restore(spark.createDataFrame(odd, "doc_id long, text string"), model.letters).filter("doc_id in (1, 4)").orderBy("doc_id").collect()
    assert restored[0].text is None and restored[1].text.endswith(" plonter and snivock")


def test_without_labels_nothing_is_toxic(spark, prose):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(10)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "0 as toxic")
    for some in (labels, labels.limit(0)):
        assert all(r.score < 0.01 for r in toxicity.score(docs, toxicity.fit(docs, some)).collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0

