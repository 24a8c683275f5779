"""Token alignment against a plain comparison of all token pairs."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from kopilka.llm import alignment


def plain_alignment(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each text, pair by pair."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = alignment._byte_of_character()

    def spans(parts):
        at, out = 0, []
        for part in parts:
            out.append((at, at + len(part)))
            at += len(part)
        return out

    found, links_of = [], []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_parts = [bytes(byte_of[c] for c in byte_level.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(a_parts) != raw or b"".join(b_parts) != raw:
            found.append(None)
            links_of.append([])
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        written = ";".join("|".join(",".join(str(i) for i, (_, e) in zip(ids, where) if low < e <= high)
                                    for ids, where in ((a, a_spans), (b, b_spans))) for low, high in zip([0, *cuts], cuts))
        links_of.append([(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e])
        found.append((len(a), len(b), len(cuts), hashlib.sha256(written.encode()).hexdigest()))
    docs = Counter(pair for links in links_of for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links), f[3])
            for f, links in zip(found, links_of)]


def test_alignment_matches_all_pairs(spark):
    texts = [None, "", " ", "Hello world", "Hello world", "unbelievable tokenisation, isn't it?", "a  b\n\n c\t", "x▁y", "▁",
             "Grüße 漢字 \U0001f642   end", "<|endoftext|> <s> </s> <unk> <0x0A>", "  two  leading", "trailing  ", "\r\n",
             "'ll I'll don't " * 3, "\x00\x1c \x1d a \x1f b", "é ﬁ   x", "antidisestablishmentarianism " * 200, "1234567890 12,345.67"]
    rows = [(k, t, 7) for k, t in enumerate(texts)] + [(3, "Hello", 7), (None, "Hello there", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int").repartition(3)
    got = sorted(map(tuple, alignment.align_tokens(docs).collect()), key=repr)
    want = sorted(((r[0], *w) for r, w in zip(rows, plain_alignment([r[1] for r in rows]))), key=repr)
    assert got == want
    assert alignment.align_tokens(docs.where("false")).collect() == []


def test_long_blank_runs_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        both = alignment.TokenPair(a.read(), b.read())
    found = both.align(["x" + " " * 2_000_000 + "y"])
    assert found["n_a"][0] > 0 and found["n_groups"][0] <= min(found["n_a"][0], found["n_b"][0])
