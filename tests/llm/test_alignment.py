"""Token alignment against a plain merge of whole encodings, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from aerolake.llm.alignment import align_tokens, count_links, merged_ends
from aerolake.llm.merges import byte_of_letter

FILES = os.environ["TOKENIZER_DIR"]
TOKENIZER, MODEL = os.path.join(FILES, "byte_bpe_50k.json"), os.path.join(FILES, "piece_bpe_32k.model")
SPELLED = "two  spaces\tand\n\n lines", " leading", "trailing  ", " ", "   ", "<s> </s> <unk> <0x41> <|endoftext|>", "İß日本語　🙂é́"
WITHOUT_TOKENS = None, "", "a▁b"


@cache
def libraries() -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=MODEL)


def plain(text: str | None) -> tuple[list, list]:
    """Both encodings of a whole text, as ids with their bytes."""
    if not text:
        return [], []
    tokenizer, model = libraries()
    byte = byte_of_letter()
    a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i)))
         for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
         for i in model.encode(text)]
    if any(b"".join(x for _, x in found) != (" " + text).encode() for found in (a, b)):
        return [], []
    return a, b


def spans(tokens: list) -> list:
    ends = np.cumsum([len(x) for _, x in tokens]).tolist()
    return [(i, e - len(x), e) for (i, x), e in zip(tokens, ends)]


def test_merge_is_the_same_for_any_piece_size():
    rng = random.Random(4)
    for _ in range(50):
        last = rng.randrange(5, 300)
        a, b = (np.array(sorted({last, *rng.sample(range(1, last + 1), rng.randrange(1, last))})) for _ in range(2))
        whole = merged_ends(a, b, 10_000)
        for work in (1, 3, 64):
            assert all((x == y).all() for x, y in zip(whole, merged_ends(a, b, work)))
        _, _, closes = whole
        assert closes.sum() == len(set(a.tolist()) & set(b.tolist()))


def test_groups_links_and_counts_match_a_plain_version(spark):
    rng = random.Random(7)
    words = "the tokenizer splits Überraschung and 12345 into pieces; élan, naïve don't x1".split()
    texts = [*SPELLED, *WITHOUT_TOKENS, *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40))]
    texts += [texts[-1]] * 3 + [" ".join(rng.choices(words, k=20_000))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, tokens_a string").repartition(4)
    aligned = align_tokens(docs, TOKENIZER, MODEL).cache()
    found = {r["doc_id"]: r for r in aligned.collect()}
    judged = {r["doc_id"]: r for r in count_links(aligned.drop("token_groups")).collect()}

    links, having = {}, Counter()
    for i, text in enumerate(texts):
        a, b = map(spans, plain(text))
        shared = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, begin = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(t) for t, s, e in side if begin <= s and e <= end) for side in (a, b))
                          if len(a) < 1000 else "")
            begin = end
        row = found[i]
        assert (row["tokens_a"], row["tokens_b"]) == (len(a), len(b)), text
        if len(a) < 1000:
            assert row["token_groups"] == ";".join(groups), text
        assert row["token_groups"].count(";") + bool(a) == len(shared)
        links[i], at = Counter(), 0
        for t, s, e in a:
            while at and b[at - 1][2] > s:
                at -= 1
            while at < len(b) and b[at][1] < e:
                if b[at][2] > s:
                    links[i][t, b[at][0]] += 1
                at += 1
        having.update(links[i].keys())
    assert all(found[texts.index(t)]["tokens_a"] == 0 for t in WITHOUT_TOKENS)
    best = defaultdict(int)
    for (a, _), n in having.items():
        best[a] = max(best[a], n)
    for i, own in links.items():
        assert found[i]["token_links"] == sorted(a << 32 | b for a, b in own.elements())
        assert judged[i]["link_sum"] == sum(n * having[p] for p, n in own.items())
        assert judged[i]["link_best"] == sum(n for p, n in own.items() if having[p] == best[p[0]])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(docs, TOKENIZER, MODEL)).count() == 0
