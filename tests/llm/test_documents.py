"""Operators over documents, on small made-up rows with NULLs, empty and long texts, repeated rows and clashing column names."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm import edits, language, lines, linking, mixing, near_duplicates, packing, quality, rules
from lockstep.llm import text as tx

SCHEMA = "doc_id long, text string, lang string, source string, size long, label string, bucket int"


def documents(spark, rows):
    """(doc_id, text, lang, source) rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "l", 2) for r in rows], SCHEMA)


def shingle_similarity(a, b):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


@pytest.fixture()
def odd(spark, prose):
    long = prose(1, 30_000)
    return documents(spark, [(1, None, None, None), (2, "", "a", "x"), (3, "one", "a", "x"), (4, long, "a", "x"), (4, long, "a", "x"), (None, prose(2, 60), None, "y"),
                             (5, " \n\t ", "b", ""), (6, prose(3, 200), "b", "y"), (7, prose(3, 200), "b", "y")])


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for docs, n in ((odd, 9), (odd.limit(0), 0)):
        model = quality.fit(docs, docs.filter("doc_id > 5"))
        scores = [r.score for r in quality.score(docs, model).collect()]
        assert len(scores) == n and all(0 <= s <= 1 for s in scores)
        assert quality.keep_good(docs, model, 0.0).count() == n
        assert near_duplicates.near_duplicate_classes(docs).count() == n
        assert near_duplicates.keep_first_of_each_class(docs).columns == docs.columns
        assert lines.drop_repeated_lines(docs).columns == docs.columns
        mixed = mixing.mix_sources(docs)
        assert mixed.count() == n and mixing.mixed_documents(mixed).columns == docs.columns
        assert {r.doc_id for r in packing.pack_documents(docs, tokenizer).collect()} == {r.doc_id for r in docs.collect()}
        assert rules.measure(docs).count() == n
        assert language.identify(docs, language.learn(docs)).count() == n


def test_near_duplicates_match_brute_force(spark, prose):
    rng, texts = random.Random(4), []
    for i in range(25):
        words = prose(i, rng.randint(30, 300)).split()
        for _ in range(rng.choice([1, 1, 3, 6])):
            copy = words.copy()
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and shingle_similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(group))
    assert {r.doc_id for r in near_duplicates.keep_first_of_each_class(docs).collect()} == set(group)


def test_only_shingles_of_documents_that_may_be_copies_are_written(spark, prose, monkeypatch):
    written, store = [], near_duplicates.store

    def watched(rows, name):
        table = store(rows, name)
        written.extend(r.id for r in table.collect() if "shingles" in table.columns)
        return table

    monkeypatch.setattr(near_duplicates, "store", watched)
    docs = documents(spark, [(i, prose(i, 80), None, None) for i in range(50)] + [(50, prose(7, 80) + " end", None, None)])
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {i: i for i in range(50)} | {50: 7} and sorted(written) == [7, 50]


def test_signatures_estimate_the_similarity_of_weighted_sets():
    weights = np.array([1.0, 2, 3, 1, 2, 6]), np.array([0, 0, 0, 1, 1, 1])
    elements = np.array([1, 2, 3, 1, 2, 4], np.uint32)
    signed = near_duplicates.signatures(weights[1], elements, weights[0], 2, 2000)
    a, b = {1: 1.0, 2: 2.0, 3: 3.0}, {1: 1.0, 2: 2.0, 4: 6.0}
    expected = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in (1, 2, 3, 4)) for d in (1, 2))
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.04


def test_repeated_lines_go_but_their_first_occurrence_and_short_ones_stay(spark, prose):
    same, other = prose(1, 400), prose(2, 30)
    near = same.replace(same.split()[7], "changed", 1)
    docs = documents(spark, [(1, f"{same}\nshort line\n\n{other}", "a", "s"), (2, f"short line\n{near}\n{prose(3, 20)}", "a", "s"), (3, f"{same.upper()}!\n{other}", "a", "s"), (4, "", "a", "s")])
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {1: f"{same}\nshort line\n\n{other}", 2: f"short line\n{prose(3, 20)}", 4: ""}


def test_lines_with_a_few_changed_words_go(spark, prose):
    rng, texts = random.Random(6), []
    for i in range(60):
        words = prose(1000 + i, 60 if i % 2 else 12).split()
        texts.append(" ".join(words))
        for at in rng.sample(range(len(words)), len(words) // 12):
            words[at] = "other"
        texts.append(" ".join(words))
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    assert {r.doc_id for r in lines.drop_repeated_lines(docs).collect()} == set(range(0, 120, 2))


def test_sketches_of_lines_that_occur_once_are_written_once(spark, prose, monkeypatch):
    written, store = [], lines.store

    def watched(rows, name):
        table = store(rows, name)
        written.append(table.count() if "sketch" in table.columns else 0)
        return table

    monkeypatch.setattr(lines, "store", watched)
    docs = documents(spark, [(i, f"{prose(i, 20)}\n{prose(i % 59, 30)}", None, None) for i in range(60)])
    cut = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert cut == {i: f"{prose(i, 20)}\n{prose(i, 30)}" for i in range(59)} | {59: prose(59, 20)}
    assert 121 <= sum(written) < 125  # 120 lines, and one that repeats


def test_few_long_words_and_text_without_spaces_are_compared(spark):
    # Made-up rows of characters, not sentences.
    rng = random.Random(7)
    chinese, thai = ("".join(chr(rng.randrange(low, high)) for _ in range(60)) for low, high in ((0x4E00, 0x9000), (0xE01, 0xE2F)))
    texts = ["All rights reserved.", chinese, thai, "all rights reserved", chinese[:30] + "\u4e00" + chinese[31:], thai[:20] + thai[21:], chinese[::-1], "one two"]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate([*texts, "one two"])])
    assert {r.doc_id for r in lines.drop_repeated_lines(docs).collect()} == {0, 1, 2, 6, 7, 8}


def test_highest_quotients_get_the_seats():
    rng = random.Random(1)
    for _ in range(50):
        weights = [rng.choice([0.5, 1, 2, 7.3]) for _ in range(rng.randint(1, 6))]
        caps, seats = [rng.randint(0, 9) for _ in weights], rng.randint(0, 30)
        got = [0] * len(weights)
        for _ in range(min(seats, sum(caps))):
            got[max((i for i in range(len(weights)) if got[i] < caps[i]), key=lambda i: (weights[i] / (2 * got[i] + 1), -i))] += 1
        found = mixing.sainte_lague(weights, seats, caps)
        assert sum(found) == sum(got) and sorted(w / (2 * n + 1) for w, n in zip(weights, found)) == pytest.approx(sorted(w / (2 * n + 1) for w, n in zip(weights, got)))


def test_mixture_comes_near_its_targets_and_holds_what_was_decided(spark, prose):
    rng = random.Random(2)
    docs = documents(spark, [(i, prose(i, rng.randint(1, 400)), None, rng.choice(["a", "b", "b", "b", None])) for i in range(300)])
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.document.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert all(r.taken <= 3 * r["size"] for r in rows)
    words = Counter()
    for r in mixing.mixed_documents(mixed).collect():
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({r.document.doc_id: r.taken for r in rows if r.taken})


def test_packing_gives_back_the_tokens_of_every_document_without_padding(spark, prose):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(i, 20 * i) for i in range(60)] + ["It's 3.5, İstanbul. É, <|endoftext|> a\x1cb\u0085c 漢字。", prose(99, 9000)]
    pieces = packing.pack_documents(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]).repartition(3), path).collect()
    tokenizer, found = Tokenizer.from_file(path), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in ends.values())


def test_documents_are_cut_only_if_no_sequence_has_room():
    rng = random.Random(9)
    lengths = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(2000)]
    room = packing.lengths_without_padding(sum(lengths), 4096)
    for document, start, length, sequence, _ in packing.pack(lengths):
        assert length == lengths[document] - start or max(room) < lengths[document] - start
        room[sequence] -= length


def test_quality_model_learns_without_bad_examples():
    rng = random.Random(3)
    good = [" ".join(rng.choices(["plain", "words", "in", "a", "row."], k=50)) for _ in range(900)]
    bad = [" | ".join(rng.choices(["Menu", "Buy!!", "$$$", "HOME"], k=50)) for _ in range(200)]
    x = quality.features(pa.array(good[:300] + good[300:] + bad))
    model = quality.fit_features(x, np.arange(len(x)) < 300)
    assert 0.6 < model.prior < 0.85
    assert (model.score(x[:900]) > 0.3).mean() > 0.98 and (model.score(x[900:]) < 0.3).mean() > 0.98


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["Some words here.", "", None, "| x |", "more More"]
    together, alone = quality.features(pa.array(texts)), [quality.features(pa.array([t], pa.string()))[0] for t in texts]
    assert np.array_equal(together, np.array(alone))


def test_text_counts_match_plain_python(prose):
    texts = [None, "", "a\n\na\n b\n b\nb", "é # é # é # é #", prose(1, 50) + "\n" + prose(1, 50) + "\n" + prose(1, 50), "x y z x y\x0bz", "\n\n"]
    for _, _, data, offsets in tx.slices(pa.array(texts)):
        found = list(zip(*(c.tolist() for c in rules.count_text(data, offsets))))
    for text, counts in zip(texts, found, strict=True):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        spoken = [line for line in (text or "").split("\n") if line.strip()]
        assert counts == (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(spoken) - len(set(spoken)), len(covered))


def test_binomial_bound_is_exact():
    # 0 of n proves a share below 1 - error ** (1 / n)
    assert rules.at_most(0, 300, 0.01, 0.05) and not rules.at_most(0, 298, 0.01, 0.05)
    assert not rules.at_most(5, 300, 0.01, 0.05)


def test_few_good_documents_suffice_for_cutoffs(spark, prose):
    # Made-up texts; every third one is full of symbols.
    docs = documents(spark, [(i, prose(i, 80) + " # | $ % & *" * (i % 3 == 0), "ab"[i % 2], None) for i in range(1500)])
    measured = rules.measure(docs)
    good = docs.filter("doc_id % 3 = 1")
    judged = rules.apply_cutoffs(measured, rules.choose_cutoffs(measured, good)).select("doc_id", "passes").collect()
    kept = {kind: [r.passes for r in judged if r.doc_id % 3 == kind] for kind in (0, 1)}
    assert not any(kept[0]) and sum(kept[1]) >= 0.98 * 500


def test_passages_in_another_language_are_found(spark):
    # Made-up languages with their own syllables.
    rng = random.Random(5)
    say = lambda syllables, n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    one, two = "ka lo mi ru".split(), "sch ent ung ber".split()
    model = language.learn(documents(spark, [(i, say((one, two)[i % 2], 200), "ab"[i % 2], None) for i in range(20)]))
    mixed = say(one, 50) + " " + say(two, 30) + " " + say(one, 10)
    rows = language.identify(documents(spark, [(1, mixed, None, None), (2, "12 34 !", None, None), (3, say(two, 5), None, None)]), model).collect()
    assert [r.lang for r in rows] == ["a", "und", "b"]
    assert [tuple(s) for s in rows[0].spans] == [("a", 0, 50), ("b", 50, 30), ("a", 80, 10)]


def test_labels_of_words_are_the_best_there_are():
    """Against all labellings of short texts."""
    from itertools import product
    rng = np.random.default_rng(1)
    for _ in range(300):
        scores, penalty = rng.normal(size=(6, 3)).astype(np.float32), 1.5
        worth = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(worth, product(range(3), repeat=6)))
        for label in (language.viterbi, language.label_words):
            assert worth(label(scores, np.array([0]), np.array([6]), penalty).tolist()) == pytest.approx(best, abs=1e-5)


def test_more_languages_than_a_byte_holds():
    scores = np.zeros((4, 400), np.float32)
    scores[:2, 290], scores[2:, 310] = 9, 9
    assert language.label_words(scores, np.array([0]), np.array([4]), 2.0).tolist() == [290, 290, 310, 310]


def test_letters_of_every_script_count(spark):
    # Made-up words of the first letters of each alphabet.
    rng, first = random.Random(8), {"hy": 0x561, "ka": 0x10D0, "am": 0x1200, "km": 0x1780, "my": 0x1000, "zgh": 0x2D30, "ff": 0x1E922}
    say = lambda language, n: " ".join("".join(chr(first[language] + rng.randrange(20)) for _ in range(6)) for _ in range(n))
    model = language.learn(documents(spark, [(i, say(x, 200), x, None) for i, x in enumerate([*first] * 2)]))
    rows = language.identify(documents(spark, [(i, say(x, 30), None, None) for i, x in enumerate(first)] + [(99, "\u201c12\u201d \u2014 \u20ac3", None, None)]), model).collect()
    assert [r.lang for r in rows] == [*first, "und"]


def test_components_match_union_find(spark):
    chain, star = [(i, i + 1) for i in range(1, 40)], [(100, i) for i in range(101, 200)]
    rng = random.Random(5)
    links = chain + star + [(5001, 5000), (5000, 5001)] + [(rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(150)]
    first = {i: i for pair in links for i in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    assert {r.id: r.label for r in linking.components(spark.createDataFrame(links, "a long, b long")).collect()} == first
    assert linking.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_forgetting_rare_words_changes_no_ids(monkeypatch, prose):
    monkeypatch.setattr(packing, "MAX_CACHED_WORDS", 60)
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in range(30):
        texts = [prose(i, 20) + " Überzug İx naïve réeuxê, 漢字 x1", "the same words each time."]
        (_, _, data, offsets), = tx.slices(pa.array(texts))
        assert [x.tolist() for x in tokenizer.encode(data, offsets)] == [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(tokenizer.known) <= 60


def test_words_with_accents_get_the_ids_of_the_tokenizer():
    # Made-up words.
    text = "osóciónta Êen einütz Verä naïve ñandú straßé 漢字 слово λόγος déjà."
    tokenizer, data = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), np.frombuffer(text.encode(), np.uint8)
    assert tokenizer.encode(data, np.array([0, len(data)]))[0].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("reach", [1, 150])
def test_linked_items_of_a_bucket_share_a_component_even_if_most_resemble_no_leader(spark, reach):
    members = spark.range(0, 400).selectExpr("id", "10L as size", "explode(array(0L, 1000 + id div 7)) as bucket").union(spark.createDataFrame([(5000, 10, 0)], "id long, size long, bucket long"))
    compared = []

    def verify(pairs):
        compared.append(pairs.count())
        return pairs.filter(f"b - a <= {reach}")

    assert {r.id: r.label for r in linking.link_buckets(members, verify, 0.8).collect()} == dict.fromkeys(range(400), 0)
    assert reach == 1 or sum(compared) < 5000


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return row[-1]


def test_edit_distances_match_the_plain_table():
    # Made-up strings of letters.
    rng = random.Random(2)
    a = ["", "", "abc"] + ["".join(rng.choices("abcé漢", k=rng.randrange(150))) for _ in range(200)]
    b = ["", "ab", ""] + ["".join(c if rng.random() < 0.9 else "xy" for c in s) if i % 3 else s[::-1] for i, s in enumerate(a[3:])]
    expected = [plain_distance(s, t) for s, t in zip(a, b, strict=True)]
    assert edits.distances(a, b).tolist() == expected
    allowed = [max(len(s), len(t)) // 5 for s, t in zip(a, b, strict=True)]
    assert edits.within(a, b, allowed).tolist() == [d <= k for d, k in zip(expected, allowed, strict=True)]
    texts = ["".join(c if rng.random() < 0.85 else "x" for c in "abcdé" * 8) for _ in range(30)] + a[3:20]
    x, y = np.triu_indices(len(texts), 1)
    near = edits.similar_pairs(texts, np.zeros(len(texts), int), x, y, 0.2)
    assert near.tolist() == [plain_distance(texts[i], texts[j]) <= max(len(texts[i]), len(texts[j])) // 5 for i, j in zip(x, y, strict=True)]


def test_lines_with_most_words_in_common_need_no_comparison_of_letters(monkeypatch, prose):
    compared, measure = [], edits._in_batches
    monkeypatch.setattr(edits, "_in_batches", lambda pairs, how: compared.extend(pairs) or measure(pairs, how))
    words = prose(5, 200).split()
    moved = [*words[:20], "more", *words[20:90], "other", *words[91:150], *words[152:]]
    a, b = " ".join(words), " ".join(moved)
    assert edits.within([a, a], [b, b[::-1]], [len(a) // 5] * 2).tolist() == [True, False]
    assert all(len(x) + len(y) > len(a) for x, y in compared) and len({id(p[0]) for p in compared}) == 1


def test_items_without_a_match_get_no_bucket_rows(spark):
    # Items 2n and 2n + 1 have the second of three numbers in common, if n is divisible by 50.
    items = spark.range(4000).selectExpr("id", "array(id, if(id div 2 % 50 = 0, -1 - id div 2, 10000 + id), 20000 + id) as numbers", "cast(id as string) as name")
    rows = linking.possible_members(items.repartition(5), "numbers").collect()
    found = {(r.id, r.band) for r in rows}
    assert {(i, 1) for i in range(4000) if i // 2 % 50 == 0} <= found and len(found) < 100
    assert all(r.name == str(r.id) for r in rows)
    assert len({r.bucket for r in rows if r.band == 1 and r.id // 2 % 50 == 0}) == 40
    assert linking.possible_members(items.limit(0), "numbers").isEmpty()


@pytest.mark.parametrize("piece", [30, 1000])
def test_similar_items_of_large_buckets_share_a_label_however_the_bucket_is_cut(spark, piece):
    # Items 0 to 299 resemble each other; of the others only neighbours with an even smaller number do.
    members = spark.range(600).selectExpr("id", "0 as band", "0L as bucket").union(spark.range(600).selectExpr("id", "1 as band", "1L + id div 2 as bucket"))
    contents, one = spark.range(600).selectExpr("id", "id as number"), np.ones

    def similar(rows, x, y):
        a, b = (rows["number"].to_numpy()[i] for i in (x, y))
        low, high = np.minimum(a, b), np.maximum(a, b)
        return (high < 300) | (low >= 300) & (high - low == 1) & (low % 2 == 0)

    labels = linking.link_contents(linking.shared_buckets(members), contents, lambda rows, x, y: one(len(x)), similar, piece)
    assert {r.id: r.label for r in labels.collect()} == {i: 0 if i < 300 else i - i % 2 for i in range(600)}


def test_possible_matches_hold_every_match_and_few_other_rows(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 3) as id", "id as bucket")
    found = {r.bucket for r in linking.possible_matches(rows, rows.filter("bucket % 50 = 3").select("id")).collect()}
    assert set(range(3, 20_000, 50)) <= found and len(found) < 450
    assert linking.possible_matches(rows, rows.limit(0).select("id")).isEmpty()
