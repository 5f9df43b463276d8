"""The corpus operators against plain restatements of what they compute, on small tables.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.llm import backoff, simhash, vectors, warc
from aerolake.llm.imatch import band_lexicon, compare_with_next
from aerolake.llm.language import fit_centroids, identify
from aerolake.llm.lines import drop_templates
from aerolake.llm.packing import BestFit, pack_pieces
from aerolake.llm.pretokens import Pieces
from aerolake.llm.substrings import drop_repeats
from aerolake.llm.tokens import decode_ids, encode_texts, token_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, text_2 string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "a", "sea", "Blue", "wind", "turns", "é", "over", "stone", "x1", "and"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    found = [prose(rng, rng.randrange(1, 200)) for _ in range(60)]
    passage = prose(rng, 60)
    found += [f"{prose(rng, 20)}\n{passage} {prose(rng, 9)}" for _ in range(8)]
    found += [found[0]] * 5 + ["", None, "  \n\t", "word", "a " * 500, prose(rng, 30_000), "İ ß 日本語 　 'tis they'll"]
    return found


def table(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_windows_go(spark, texts):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = by_id(drop_repeats(table(spark, texts)))
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 34) if count[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i]["repeat_words"], found[i]["repeat_removed"]) == (len(w), len(gone))
        assert found[i]["repeat_sha256"] == hashlib.sha256(kept).hexdigest()
        assert found[i]["text"] == (kept.decode() if gone else texts[i])
        assert found[i]["text_2"] == "other"


def test_scores_match_the_plain_model_which_sums_to_one(spark):
    rng = random.Random(5)
    train = [prose(rng, rng.randrange(3, 40)) + " word%d" % (i % 25) for i in range(60)]
    texts = train + [prose(rng, 20), "sea unseen word3 the", "unseen", "", "word1 word2 word3"]
    words = [[*t.lower().split(), "END"] for t in texts]
    one = Counter(w for t in words[:60] for w in t)
    two = Counter(p for t in words[:60] for p in zip(["BEGIN", *t], t))
    past = Counter(h for h, _ in two.elements())
    size = sum(one.values())

    def kept(counts):
        factor = backoff.discounts(np.array([sum(c == r for c in counts.values()) for r in range(1, backoff.TOP + 2)]))
        return {k: c * factor[c - 1] if c <= backoff.TOP else c - backoff.SLIVER for k, c in counts.items()}

    one_kept, two_kept = kept(one), kept(two)
    single = {w: one_kept[w] / size for w in one} | {None: 1 - sum(one_kept.values()) / size}

    def chance(h, w):
        w = w if w in one else None
        if h not in past:
            return single[w]
        if (h, w) in two:
            return two_kept[h, w] / past[h]
        seen = [x for x in one if (h, x) in two]
        return single[w] * (1 - sum(two_kept[h, x] for x in seen) / past[h]) / (1 - sum(single[x] for x in seen))

    for h in [*past, "unseen"]:
        assert sum(chance(h, w) for w in single) == pytest.approx(1)
    found = by_id(backoff.score_texts(table(spark, texts), F.col("doc_id") < 60))
    for i, t in enumerate(words):
        assert found[i]["lm_score"] == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(["BEGIN", *t], t)))
        assert found[i]["lm_base"] == pytest.approx(sum(math.log10((one[w] + 1) / (size + len(one) + 1)) for w in t))
        assert (found[i]["lm_tokens"], found[i]["lm_known"], found[i]["lm_train_tokens"]) == (
            len(t), sum(w in one for w in t), size)


def test_discounts_fall_back_on_half_a_count():
    assert np.allclose(backoff.discounts(np.zeros(6, int)), [(r - .5) / r for r in range(1, 6)])
    found = backoff.discounts(np.array([1000, 300, 140, 80, 50, 35]))
    assert ((found > 0) & (found < 1)).all()


def test_scores_without_training_rows(spark, texts):
    found = by_id(backoff.score_texts(table(spark, texts), F.lit(False)))
    assert len(found) == len(texts) and all(r["lm_known"] == 0 and r["lm_train_tokens"] == 0 for r in found.values())


def test_simhash_groups_match_all_pairs(spark, texts):
    rng = random.Random(8)
    base = prose(rng, 300).split()
    near = []
    for _ in range(80):
        words = list(base)
        words[rng.randrange(300)] = "changed"
        near.append(" ".join(words))
    texts = texts + near
    prints = np.array([simhash.fingerprint(t) for t in texts]).view(np.uint64)
    group = np.arange(len(texts))
    while True:
        new = np.array([group[np.bitwise_count(prints ^ p) <= 3].min() for p in prints])
        if (new == group).all():
            break
        group = new
    found = by_id(simhash.near_groups(table(spark, texts)))
    assert [found[i]["component_id"] for i in range(len(texts))] == group.tolist()
    assert found[texts.index("")]["print"] == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(9)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(9999)}" for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, a), (8, e), (5, e), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"] or "") for r in found) == Counter(
        [(9, a), (None, b), (7, c), (7, d), (5, e), (None, "")])


def test_thresholds_spend_the_whole_distance():
    rng = np.random.default_rng(1)
    prints = rng.integers(-2**63, 2**63, 5000)
    parts = simhash.Parts(prints, len(prints), 3)
    assert sorted(np.concatenate(parts.bits).tolist()) == list(range(64))
    assert ((parts.thresholds(parts.values(prints)) + 1).sum(axis=0) == 4).all()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    center = rng.standard_normal((6, 16))
    rows = [list(map(float, c + rng.standard_normal(16) * s)) for c in center for s in [.05] * 20 + [.3] * 10]
    rows += [rows[0]] * 4 + [[0.0] * 16, None, [], [float("nan")] * 16, [1.0, None] * 8, [1.0] * 3]
    unit = np.zeros((len(rows), 16))
    for i, r in enumerate(rows[:-5]):
        if r and any(r):
            unit[i] = np.array(r) / np.linalg.norm(r)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while True:
        new = np.array([min(group[i], *group[near[i]]) if near[i].any() else group[i] for i in range(len(rows))])
        if (new == group).all():
            break
        group = new
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vectors.near_vectors(df).collect()}
    assert [found[i]["n_links"] for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == group.tolist()


def test_vector_pairs_in_a_crowd_are_all_found(spark):
    rng = np.random.default_rng(5)
    center, own = rng.standard_normal(32), rng.standard_normal((3000, 32))
    own -= np.outer(own @ center, center) / (center @ center)
    rows = 2 * center / np.linalg.norm(center) + own / np.linalg.norm(own, axis=1, keepdims=True)
    rows = np.concatenate([rows, rows[:300] + .1 * rng.standard_normal((300, 32))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(df).collect()}
    assert [found[i] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()


def test_pieces_match_the_pattern():
    rng = random.Random(1)
    letters = list("aZé '' '''srtvemld19!?\n\t 　½中")
    texts = ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(5000)] + ["", None, "x're 'll"]
    found, at = Pieces(texts), 0
    for text, n in zip(texts, found.counts.tolist()):
        assert [found.text(i) for i in range(at, at + n)] == regex.findall(PATTERN, text or "")
        at += n


def test_token_ids_and_round_trip(spark, texts):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = encode_texts(table(spark, texts), RANKS)
    found, back = by_id(ids), by_id(decode_ids(ids, RANKS))
    for i, t in enumerate(texts):
        assert found[i]["ids"] == library.encode_ordinary(t or "")
        assert bytes(back[i]["data"]).decode() == (t or "")


def test_packed_pieces_lie_side_by_side(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_pieces(token_pieces(table(spark, texts), path)).collect()
    own, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 2048 and r["start"] == len(own.get(r["doc_id"], []))
        own.setdefault(r["doc_id"], []).extend(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        assert own[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_fullest_bin_closes_first():
    fit = BestFit(10, 2)
    assert [fit.put(x) for x in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_template_lines_stay_once(spark):
    rng = random.Random(4)
    own = [prose(rng, 15) for _ in range(30)]
    texts = [f"{own[i]}\nPage {i} of 30, printed by the town library for readers\n\nend {i}" for i in range(30)]
    found = by_id(drop_templates(table(spark, [*texts, None, "", own[0]]), min_docs=10))
    with_line = [i for i in range(30) if "Page" in found[i]["text"]]
    assert len(with_line) == 1
    assert all(own[i] in found[i]["text"] for i in range(30))
    assert found[30]["text"] is None and found[31]["text"] == "" and found[32]["text"] == own[0]


def test_templates_with_scattered_fields_are_found(spark):
    # Made-up notices: one changing word in most places where a template could be cut.
    texts = [f"Posted by the n{c} in the c{c} section of the p{c} with k{c} cover"
             for c in (a + b for a in "abcdef" for b in "ghijk")]
    other = [f"Posted by the {' '.join(c * k for k in range(1, 12))}" for c in "lmnopqrstuvw"]
    found = by_id(drop_templates(table(spark, texts + other), min_docs=10))
    assert sum(found[i]["line_dropped"] for i in range(30)) == 29
    assert [found[30 + i]["text"] for i in range(12)] == other


def test_equal_lines_stay_in_one_document(spark):
    docs = table(spark, ["one line here\nshared by two of them", "shared by  two of them\n\nanother", "\nanother one"])
    found = by_id(corpus_pipeline.drop_template_lines(spark, docs, ""))
    assert sorted(found[i]["text"].count("shared") for i in range(2)) == [0, 1]
    assert "one line here" in found[0]["text"] and found[1]["text"].endswith("\nanother")
    assert found[2]["text"] == "\nanother one"


def test_fingerprints_of_edited_texts(spark, texts):
    docs = table(spark, texts)
    found = by_id(compare_with_next(docs, band_lexicon(docs), 4))
    order = sorted(range(len(texts)), reverse=True)
    for i, j in zip(order, order[1:] + order[:1]):
        a, b = texts[i] or "", texts[j] or ""
        assert found[i]["edited"] == a[:len(a) - len(a) // 2] + b[:len(a) // 2]
        assert found[i]["near_next"] == 1 or a != b
    assert len({found[i]["fingerprint"] for i, t in enumerate(texts) if t == texts[0]}) == 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    words = {"en": ["the", "which", "through", "and", "with"], "de": ["der", "nicht", "über", "und", "schön"]}
    rows = [(i, " ".join(rng.choices(words[x], k=30)), x) for i, x in enumerate(["en", "de"] * 60)]
    model = fit_centroids(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    odd = [(200, None, None), (201, "12 34 !", None), (202, "", None)]
    found = by_id(identify(spark.createDataFrame(rows[80:] + odd, "doc_id long, text string, lang string"), model))
    assert all(found[i]["lang_pred"] == x and not found[i]["lang_rejected"] for i, _, x in rows[80:])
    assert all(found[i]["lang_pred"] == "und" and found[i]["lang_rejected"] for i in (200, 201, 202))


def test_packaged_pages_come_back(spark, tmp_path):
    large = "é" * 900
    pages = [(1, "http://a/", large), (2, None, large), (3, "http://b/ c\r\n", "small"), (4, "x", "small"), (5, "x", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {int(r["own"]): r for r in warc.read_packages(warc.write_packages(df, str(tmp_path / "out"))).collect()}
    assert (found[1]["record_type"], found[1]["refers_to"], found[2]["record_type"]) == ("revisit", "2", "response")
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert i == 1 or bytes(found[i]["payload"]) == data


def test_directories_with_more_entries_than_plain_ones_hold():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for i in range(66_000):
            package.writestr(str(i), b"")
        package.writestr("last", b"found")
    source = pa.BufferReader(data.getvalue())
    members = warc.zip_members(source)
    assert len(members) == 66_001
    source.seek(warc.member_start(source, members["last"]))
    assert source.read(5) == b"found"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert drop_repeats(docs).count() == drop_templates(docs).count() == simhash.near_groups(docs).count() == 0
    assert backoff.score_texts(docs, F.lit(True)).count() == encode_texts(docs, RANKS).count() == 0
    assert fit_centroids(docs) is None and identify(docs, None).count() == 0
    assert compare_with_next(docs, band_lexicon(docs), 3).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
