"""Token links against a plain version that encodes whole texts and compares all pairs of tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tests.support import data_dir
from tillroll.llm import token_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows):
    """The result for (id, text) rows by its definition."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    values = token_links.Vocabularies(*FILES)
    found = []
    for doc, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        sides = []
        for ids, value in ((a, values.first_bytes), (b, values.second_bytes)):
            end, spans = 0, []
            for i in ids:
                spans.append((i, end, end + len(value[i])))
                end += len(value[i])
            sides.append(spans if b"".join(value[i] for i in ids) == whole else None)
        if None in sides:
            sides = [[], []]
        links, start = [], 0
        for i, begin, end in sides[0]:
            while start < len(sides[1]) and sides[1][start][2] <= begin:
                start += 1
            place = start
            while place < len(sides[1]) and sides[1][place][1] < end:
                links.append((i, sides[1][place][0]))
                place += 1
        ends = sorted({s[2] for s in sides[0]} & {s[2] for s in sides[1]})
        groups = [["", ""] for _ in ends]
        for side, spans in enumerate(sides):
            group = 0
            for i, _, end in spans:
                groups[group][side] += f",{i}" if groups[group][side] else f"{i}"
                group += end == ends[group]
        spelled = ";".join("|".join(g) for g in groups)
        found.append((doc, len(sides[0]), len(sides[1]), len(ends), links, hashlib.sha256(spelled.encode()).hexdigest() if spelled else ""))
    counts = Counter(pair for f in found for pair in set(f[4]))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return sorted((d, a, b, g, len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), h)
                  for d, a, b, g, links, h in found)


def check(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, slice string")
    got = token_links.link_tokens(df, *FILES, **options)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_links_of_odd_texts_equal_the_plain_version(spark):
    texts = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b\n c", "tab\t x", "it's 'so'", "x<|endoftext|> y", "<s> </s>", "naïve café 日本語 😀😀",
             "▁", "a▁b c", "ﬁ é", "\x00 \x1f x", "don't don't don't", "a\u180e b", "a  b", "1234 5678.90", "the " * 50, "z" * 3000, "the  the"]
    check(spark, [(i, t) for i, t in enumerate(texts)] + [(5, "a"), (3, "the quick brown fox")], parts=3)
    check(spark, [])


def test_links_of_documents_equal_the_plain_version(spark, monkeypatch):
    table = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet", columns=["doc_id", "text"])
    check(spark, [tuple(r.values()) for r in table.to_pylist()])


def test_long_texts_are_split_into_parts_without_effect(monkeypatch):
    monkeypatch.setattr(token_links, "PART_CHARS", 7)
    monkeypatch.setattr(token_links, "PART_WORDS", 3)
    monkeypatch.setattr(token_links, "LEARNED_CHARS", 20)
    words, text = token_links.Words(token_links.Vocabularies(*FILES)), "one two  three four\n five six seven eight. nine "
    numbers = words.numbers(text, exact=True)
    words.learn()
    assert int(words.facts[numbers, 0].sum()) == plain([(1, text)])[0][1]
    assert words.digest(numbers) == plain([(1, text)])[0][7]


def test_merging_runs_equals_counting(monkeypatch):
    import numpy as np

    monkeypatch.setattr(token_links, "BLOCK", 3)
    monkeypatch.setattr(token_links, "MERGED", 10)
    draw = np.random.default_rng(5)
    runs = [token_links.Run(np.unique(draw.integers(0, 60, n)), None) for n in (0, 1, 40, 25, 7, 60)]
    runs = [token_links.Run(r.pairs, draw.integers(1, 9, len(r.pairs))) for r in runs]
    expected = Counter()
    for r in runs:
        expected.update(dict(zip(r.pairs.tolist(), r.counts.tolist())))
    merged = token_links.merge_runs(runs)
    assert dict(zip(merged.pairs.tolist(), merged.counts.tolist())) == expected and (np.diff(merged.pairs) > 0).all()
    assert len(token_links.merge_runs([]).pairs) == 0
