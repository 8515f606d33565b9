"""Operators against brute-force versions, round trips and held-out accuracy on small corpora made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm import (boilerplate, decontamination, fingerprints, language, lengths, near_duplicates, packing,
                         quality, toxicity, urls)
from paysift.llm.tokens import VOCABULARY, encoder, read_vocabulary
from tests.llm.conftest import invented_words


def five_word_shingles(text: str) -> set[str]:
    words = text.lower().split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def edited(words: list[str], changes: int, seed: int) -> str:
    draw, out = random.Random(seed), list(words)
    for i in draw.sample(range(len(out)), changes):
        out[i] = f"changed{seed}x{i}"
    return " ".join(out)


def test_ids_equal_those_of_the_tokenizer():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    words = invented_words(3, 20_000, "aeiounrtslcdmpgbfhvwkyz\u00e9\u00e8\u00fc\u00df\u00f1\u0130\u01c6AEI'")
    texts = [" ".join(words), "It's 12.50 for <|endoftext|> ###\n\tcafe\u0301 \u03a3\u03a3 \u4e2d\u6587 a\x1cb \U0001f600!!", "", "  "]
    for text in texts:
        packed = encoder(read_vocabulary()).encode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == reference.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_id_once(make_docs):
    texts = {i: " ".join(invented_words(i, 40 * i)) for i in range(60)}
    rows = packing.pack(make_docs(list(texts.items())), capacity=512).toPandas()
    encode = encoder(read_vocabulary()).encode
    for doc_id, some in rows.groupby("doc_id"):
        ids, at = encode(texts[doc_id]) + b"\x01\x00\x00\x00", 0
        for r in some.sort_values("start").itertuples():
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + r.length)])
            at += r.length
        assert 4 * at == len(ids) == 4 * some["doc_tokens"].iloc[0]
    for _, some in rows.sort_values("offset").groupby("sequence_id"):
        assert (some["offset"] == some["length"].cumsum() - some["length"]).all() and some["length"].sum() <= 512
    assert rows["length"].sum() > 0.95 * 512 * rows["sequence_id"].nunique()


def test_best_fit_takes_the_tightest_window():
    window, offset = packing.best_fit_decreasing(np.array([7, 6, 3, 4, 1]), 10)
    assert window.tolist() == [0, 1, 0, 1, 2] and offset.tolist() == [0, 0, 7, 6, 0]


def test_length_totals_at_any_limit(spark):
    sizes = [0, 3, 3, 8, 20]
    table = lengths.length_histogram(spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "doc_id long, tokens long"))
    for r in table.collect():
        assert r["truncated_tokens"] == sum(min(n, r["tokens"]) for n in sizes)
        assert r["share_within"] == sum(n <= r["tokens"] for n in sizes) / 5
    for r in lengths.at_limits(table, [1, 5, 100]).collect():
        assert r["truncated_tokens"] == sum(min(n, r["limit"]) for n in sizes)


def test_groups_are_connected_pairs_over_the_threshold(make_docs):
    texts = {}
    for family in range(12):
        words = invented_words(100 + family, 150)
        texts |= {10 * family + i: edited(words, i, 10 * family + i) for i in range(6)}
    sets = {i: five_word_shingles(t) for i, t in texts.items()}

    def linked(least: float) -> dict[int, int]:
        group = {i: i for i in texts}
        for a in texts:
            for b in texts:
                if a < b and group[a] != group[b] and jaccard(sets[a], sets[b]) >= least:
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {i: new if g == old else g for i, g in group.items()}
        return group

    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(make_docs(list(texts.items()))).collect()}
    # Weights move the similarity by a little, so the groups lie between those at slightly different thresholds.
    surely, perhaps = linked(0.82), linked(0.78)
    assert len(set(surely.values())) < len(texts) - 20
    assert all(got[i] == got[surely[i]] and perhaps[i] == perhaps[got[i]] for i in texts)


def test_every_pair_in_a_crowd_of_variants_is_found(make_docs, monkeypatch):
    # All texts come from one source and mostly differ too much; the last 24 have a near-duplicate each.
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    source = invented_words(90, 300)
    docs = [(i, edited(source, 5, 1000 + i)) for i in range(400)]
    for i in range(400, 424, 2):
        variant = edited(source, 3, 1000 + i).split()
        docs += [(i, edited(variant, 2, 5000 + i)), (i + 1, edited(variant, 2, 6000 + i))]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(make_docs(docs)).collect()}
    assert all(got[i] == got[i + 1] for i in range(400, 424, 2))


def test_leaks_equal_a_search_of_all_windows(make_docs, spark):
    items = {i: invented_words(200 + i, 20 + i) for i in range(20)}
    docs = {i: " ".join(invented_words(300 + i, 90)) for i in range(40)}
    for i in range(20):
        passage = items[i][:-1] + ["other"] if i % 2 else items[i]
        docs[i] = f"{docs[i]}. {' '.join(passage).title()}, {docs[i + 20]}"
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(make_docs(list(docs.items())), benchmark).collect()}
    want = set()
    for d, text in docs.items():
        words = text.lower().replace(".", " ").replace(",", " ").split()
        for i, item in items.items():
            inside = five_word_shingles(" ".join(item))
            best = max(jaccard(five_word_shingles(" ".join(words[at:at + len(item)])), inside)
                       for at in range(len(words) - len(item) + 1))
            want |= {(d, i)} if best >= 0.8 else set()
    assert len(want) == 20 and got == want


def test_peeling_recovers_exactly_the_differing_digests(spark):
    draw = random.Random(4)
    sets = [(i, draw.sample(range(10 ** 12), draw.randint(0, 200)), draw.sample(range(10 ** 12), draw.randint(0, 200)))
            for i in range(40)]
    sets = [(i, a, b + a[::2]) for i, a, b in sets]
    texts = spark.createDataFrame(sets, "id long, a array<long>, b array<long>")
    pairs = fingerprints.fingerprints(texts, ["a", "b"], growth=4).withColumn("pair", F.lit(0))
    got = {r["id"]: set(r["digests"]) for r in fingerprints.differing(pairs).collect()}
    assert {i: got.get(i, set()) for i, _, _ in sets} == {i: set(a) ^ set(b) for i, a, b in sets}
    # Tables that are too small for some pairs grow until all can be told apart.
    sizes = {r["id"]: r["apart"] for r in fingerprints.differences(texts, "a", ["b"]).collect()}
    assert {i: sizes.get(i, 0) for i, _, _ in sets} == {i: len(set(a) ^ set(b)) for i, a, b in sets}


def test_fingerprints_of_edits_equal_a_comparison_of_all_pieces(make_docs):
    texts = [" ".join(invented_words(900 + i, 30 * (i % 9))) + "\n" + "shared line" * (i % 2) for i in range(30)] + [None, ""]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(make_docs(list(enumerate(texts)))).collect()}
    texts = [t or "" for t in texts]

    def pieces(text: str) -> set[str]:
        return {line[at:at + 128] for line in text.split("\n") for at in range(0, len(line), 128)}

    def alike(a: str, b: str) -> float:
        return jaccard(pieces(a), pieces(b)) if pieces(a) | pieces(b) else 1.0

    for i, text in enumerate(texts):
        after, cut = texts[(i + 1) % len(texts)], len(text) // 4
        edit = text[:len(text) - cut] + after[:cut]
        r = rows[i]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edit.encode()).hexdigest()
        assert abs(r["near_edited"] - alike(text, edit)) < 1e-9 and abs(r["near_next"] - alike(text, after)) < 1e-9


def test_cells_of_fingerprints_are_not_shuffled(make_docs, capsys):
    rows = fingerprints.fingerprint_edits(make_docs([(i, " ".join(invented_words(980 + i, 40))) for i in range(20)]))
    rows.explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out)
    assert shuffles and not [keys for keys in shuffles if "cell#" in keys]


def test_likeness_follows_from_the_returned_fingerprints(make_docs):
    docs = make_docs([(i, " ".join(invented_words(950 + i, 400))) for i in range(20)])
    rows = fingerprints.fingerprint_edits(docs)
    pairs = rows.select(F.col("doc_id").alias("id"), F.lit(0).alias("pair"), F.col("fingerprint").alias("a"),
                        F.col("edited_fingerprint").alias("b"))
    apart = {r["id"]: len(r["digests"]) for r in fingerprints.differing(pairs).collect()}
    both = rows.select("doc_id", "near_edited", (fingerprints.held(F.col("fingerprint"))
                                                 + fingerprints.held(F.col("edited_fingerprint"))).alias("both"))
    for r in both.collect():
        differ = apart.get(r["doc_id"], 0)
        assert abs(r["near_edited"] - (r["both"] - differ) / (r["both"] + differ)) < 1e-9


def test_a_far_off_id_leaves_parts_even(make_docs):
    ids = [*range(3000), 1 << 60]
    rows = fingerprints.with_next_text(make_docs([(i, str(i)) for i in ids])).collect()
    assert {r["text"]: r["next_text"] for r in rows} == {str(a): str(b) for a, b in zip(ids, [*ids[1:], ids[0]])}


def test_next_document_follows_by_id(make_docs):
    rows = fingerprints.with_next_text(make_docs([(7 * i * i, f"text {i}") for i in range(300)])).collect()
    assert {r["text"]: r["next_text"] for r in rows} == {f"text {i}": f"text {(i + 1) % 300}" for i in range(300)}


def test_lines_of_many_sites_go_and_copies_stay(make_docs):
    own = [" ".join(invented_words(400 + i, 20)) for i in range(40)]
    docs = [(i, f"All rights reserved\n{own[i]}\nseen twice {i // 2}", None, f"site{i}") for i in range(40)]
    docs += [(100 + i, own[0], None, f"site{i}") for i in range(30)]
    got = {r["doc_id"]: r["text"] for r in boilerplate.remove_boilerplate(make_docs(docs)).collect()}
    assert all(got[i] == f"{own[i]}\nseen twice {i // 2}" for i in range(1, 40))
    assert all(got[100 + i] == own[0] for i in range(30))


def test_disguised_insults_are_found(make_docs, spark):
    # The insults stand for toxic words that labels mark; all texts are made up.
    draw, plain = random.Random(5), invented_words(500, 300)
    docs, labels = [], []
    for i in range(400):
        words = draw.choices(plain, k=40)
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["grumbler", "nitwit"])
        docs.append((i, " ".join(words)))
        labels.append((i, 1, int(i % 4 == 0)))
    hidden = ["you gr0mbler", "a n1tw1t here", "such a n i t w i t", "nitwiiiit", "gru mbler"]
    docs += [(1000 + i, text) for i, text in enumerate(hidden)]
    rows = toxicity.score_toxicity(make_docs(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {r["doc_id"]: r for r in rows.collect()}
    assert all(got[i]["predicted"] == int(i % 4 == 0) for i in range(400) if got[i]["held_out"])
    assert [got[1000 + i]["predicted"] for i in range(1, 4)] == [1, 1, 1]


def test_decoding_equals_the_cheapest_of_all_readings():
    # Counts of letter sequences from a made-up vocabulary.
    text = " ".join(["you", "idiot", "such", "a", "nitwit", "the", "study", "of", "idioms"] * 20)
    codes, counts = toxicity.letter_codes(text), np.zeros(27 ** 4)
    for a, b, c, d in zip(codes, codes[1:], codes[2:], codes[3:]):
        counts[((int(a) * 27 + int(b)) * 27 + int(c)) * 27 + int(d)] += 1
    restorer = toxicity.Restorer(counts)

    def cost(word: str) -> float:
        total, seen = 0.0, [0, 0, 0]
        for code in map(int, toxicity.letter_codes(word + " ")):
            total += restorer._cost[((seen[0] * 27 + seen[1]) * 27 + seen[2]) * 27 + code]
            seen = [*seen[1:], code]
        return total

    for word in ("1d10t", "n!tw1t", "5tud7", "y0u"):
        readings = map("".join, itertools.product(*[toxicity.SIGNS.get(sign, sign) for sign in word]))
        assert restorer[word] == min(readings, key=cost)
    assert {"you", "idiot"} <= restorer.words("y o u i d i o t")
    assert restorer["idi" + "o" * 300 + "t"] == "idiot"
    assert restorer["".join(["ab"] * 200) + "1"].startswith("abab")


def test_toxic_texts_keep_their_share_in_a_sample(make_docs, spark, monkeypatch):
    # One text in ten is toxic, and half of those have no word that tells; all texts are made up.
    monkeypatch.setattr(toxicity, "PER_LABEL", 70)
    draw, plain = random.Random(6), invented_words(501, 300)
    docs = [(i, " ".join([*draw.choices(plain, k=20), *["nitwit"] * (i % 20 == 0)])) for i in range(1500)]
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(1500)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(make_docs(docs), labels).collect()}
    assert np.median([got[i] for i in range(1500) if i % 10]) < 0.12
    assert min(got[i] for i in range(0, 1500, 20)) > toxicity.TOXIC


def test_quality_of_held_out_documents(make_docs, spark):
    docs = [(i, " ".join(invented_words(600 + i, 80)) if i % 3 else " ".join(f"{w}###" for w in invented_words(i, 80)))
            for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    rows = [r for r in quality.score_quality(make_docs(docs), labels).collect() if r["held_out"]]
    assert len(rows) > 40 and all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in rows)


def test_language_of_words_in_mixed_text(make_docs):
    letters = {"aa": "aeioubdgm", "bb": "aeiouktpz"}
    docs = [(i, " ".join(invented_words(700 + i, 60, letters[lang])), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    mixed = " ".join(invented_words(1, 40, letters["aa"]) + invented_words(2, 90, letters["bb"]))
    got = {r["doc_id"]: r for r in language.identify_languages(make_docs([*docs, (999, mixed)])).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in docs if got[i]["held_out"])
    assert got[999]["lang_pred"] == "bb" and got[999]["score"] < 0.85


def test_parts_of_a_text_are_labelled_as_one_chain():
    random, cut = np.random.default_rng(3), language.CHAIN
    switch, scores, inside, part, whole = random.normal(size=(3, 3)), [], [], [], []
    for words in (1, cut, cut + 1, 3 * cut + 8):
        own = random.normal(size=(1, words, 3))
        whole.append(language.marginals(own, np.ones((1, words), bool), switch)[0][0])
        for start in range(0, words, cut):
            piece = own[0, start:start + cut]
            scores.append(np.pad(piece, ((0, cut - len(piece)), (0, 0))))
            inside.append(np.arange(cut) < len(piece))
            part.append(start // cut)
    scores, inside = np.array(scores), np.array(inside)
    chance = language.marginals(scores, inside, switch, *language.carried(scores, inside, switch, np.array(part)))[0]
    assert np.allclose(chance[inside], np.concatenate(whole))


def test_languages_that_differ_in_the_middle_of_long_words(make_docs):
    # All words start and end alike; only letters 11 to 25 of 40 tell the two made-up languages apart.
    draw, docs = random.Random(8), []
    for i in range(160):
        middle = "aeiou" if i % 2 else "kptsr"
        words = ["m" * 10 + "".join(draw.choices(middle, k=15)) + "n" * 15 for _ in range(20)]
        docs.append((i, " ".join(words), "aa" if i % 2 else "bb"))
    rows = [r for r in language.identify_languages(make_docs(docs)).collect() if r["held_out"]]
    assert len(rows) > 20 and all(r["lang_pred"] == ("aa" if r["doc_id"] % 2 else "bb") for r in rows)


def test_run_together_host_names():
    split = urls.Splitter({"casino": 50, "win": 80, "in": 90, "as": 90, "big": 60})
    assert split["bigcasinowin"] == ("big", "casino", "win")
    assert split["qzxv"] == ("qzxv",)
