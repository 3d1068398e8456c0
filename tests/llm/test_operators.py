"""Corpus operators against brute force on small invented rows, odd ones included."""

import os
import random
import re

import pytest

import corpus_pipeline
from tillroll.llm import chats, decontamination, fingerprints, language_mixture, line_runs, near_duplicates, pieces, secret_scan, sharding, toxicity

WORDS = "river stone apple cloud window paper garden silver morning forest train winter bottle music letter".split()
MODEL = pieces.piece_model(os.environ["TOKENIZER_DIR"])


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def docs(spark, rows):
    """Documents with a clashing extra column."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")


ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "word"), (94, "!!!")]


def test_secrets_have_exact_positions_and_shared_examples_are_told_apart(spark):
    # All credentials are made up for this test.
    live, shared = "Zx9Qw8Er7Ty6Ui5Op4As3", "Mn1Bv2Cx3Zl4Kj5Hg6Fd7"
    texts = [f"é日 password: hunter22 and token=abc {live}", f"see {shared} AKIA" + "A" * 16, f"see {shared} " + "ab12" * 8,
             "api_key='" + "k" * 9 + "' secret=" + "s" * 6, *(t for _, t in ODD)]
    df = spark.createDataFrame([(i, t, f"owner{i}", 1) for i, t in enumerate(texts)], "doc_id int, text string, source string, start int")
    got = {r.doc_id: r.secrets for r in secret_scan.scan_secrets(df).collect()}
    patterns = {"assign": r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for i, text in enumerate(texts):
        expected = {(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if len(m[1]) >= least[k]}
        assert {(s.kind, s.start, s.end) for s in got[i] if s.kind != "random"} == expected
    assert [texts[0][s.start:s.end] for s in got[0] if s.kind == "random"] == [live]
    assert not [s for i in (1, 2) for s in got[i] if s.kind == "random"]
    assert secret_scan.scan_secrets(df.where("false")).count() == 0


def test_smallest_capacity_equals_brute_force():
    r = random.Random(3)
    for _ in range(200):
        sizes = [r.randrange(0, 9) for _ in range(r.randrange(1, 12))]
        shards = r.randrange(1, 5)
        feasible = [c for c in range(max(sizes), sum(sizes) + 1) if len(sharding.greedy_cuts(sizes, c)) < shards]
        assert sharding.smallest_capacity(sizes, shards) == feasible[0]


def test_shards_keep_copies_together_and_number_rows(spark):
    rows = [(100 + i, prose(i % 40, 5 + i % 7)) for i in range(300)] + ODD + [(107, prose(7, 5))]
    got = sharding.shard_by_bytes(docs(spark, rows), 4).collect()
    assert len(got) == len(rows)
    text, shards = dict(rows), {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and set(shards) <= set(range(4))
    by_text = {}
    for r in got:
        by_text.setdefault(text[r.doc_id] or "", set()).add(r.shard)
        assert r.size == len((text[r.doc_id] or "").encode()) + 1
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard_by_bytes(docs(spark, []), 4).count() == 0


def test_languages_are_told_apart_and_mixtures_measured(spark):
    a, b = "the house and the garden with three white horses ", "das schöne haus und der garten mit drei weißen pferden "
    rows = [(1, a * 30, "en"), (2, b * 30, "de"), (3, a * 20, None), (4, a * 15 + b * 15, None), (5, None, "en"), (6, "123 !", None), (7, "", "de")]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_mixture.learn_languages(df)
    got = {r.doc_id: r for r in language_mixture.infer_languages(df, model).collect()}
    assert (got[3].lang_pred, got[3].score) == ("en", 1.0) and got[2].lang_pred == "de"
    assert 0.35 < got[4].shares["en"] < 0.65 and abs(sum(got[4].shares.values()) - 1) < 0.01
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (5, 6, 7))
    nothing = language_mixture.learn_languages(df.where("false"))
    assert {r.lang_pred for r in language_mixture.infer_languages(df, nothing).collect()} == {"und"}


def test_language_shares_equal_a_search_of_all_proportions():
    np = language_mixture.np
    r = np.random.default_rng(8)
    model = np.log(r.dirichlet(np.full(60, 0.3), 3) + 1e-6)
    for true in ((0.7, 0.3, 0), (0.5, 0.2, 0.3), (0.1, 0, 0.9)):
        grams = r.multinomial(20_000, np.array(true) @ np.exp(model) / (np.array(true) @ np.exp(model)).sum())
        steps = [np.array((a, b, 50 - a - b)) / 50 for a in range(51) for b in range(51 - a)]
        best = max(steps, key=lambda shares: np.log(shares @ np.exp(model) + 1e-300) @ grams)
        assert np.abs(language_mixture.mixture(grams, model) - best).max() < 0.03


def test_long_texts_have_the_trigrams_of_their_parts(monkeypatch):
    text = prose(3, 300)
    whole = language_mixture.trigrams(text)
    assert whole.sum() == len(language_mixture.NOT_LETTERS.sub(" ", text))
    monkeypatch.setattr(language_mixture, "CHARACTERS_AT_ONCE", 7)
    assert (language_mixture.trigrams(text) == whole).all()


def test_swapped_terms_keep_group_names_harmless(spark):
    # Labelled sentences invented for the test: one group is named mostly in bad ones.
    bad = [f"{prose(i, 5)} muslims vile" for i in range(60)]
    good = [f"{prose(i + 100, 5)} " + ("muslims welcome" if i < 3 else "christians welcome") for i in range(60)]
    labels = [1] * 60 + [0] * 60
    neutral = "muslims morning"
    df = docs(spark, list(enumerate(bad + good)))
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    plain = toxicity.learn_toxicity(df, marks, balance=0.0)
    fair = toxicity.learn_toxicity(df, marks, balance=20.0)
    gap = lambda m: abs(m.score(neutral) - m.score("christians morning"))
    assert gap(fair) < gap(plain) / 2
    assert fair.score("vile morning") > 0.5 > fair.score("welcome morning")
    model = toxicity.learn_toxicity(df, marks)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs(spark, ODD + [(1, "vile")]), model).collect()}
    assert scores[1] > scores[91] == scores[90] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.learn_toxicity(df, marks.where("false")).score("vile") == 0.5


def test_found_items_equal_a_search_of_whole_documents(spark):
    items = [(i, prose(1000 + i, n)) for i, n in enumerate((6, 12, 30, 75, 160, 60))]
    items += [(8, "Too short"), (9, None), (10, items[1][1].upper()), (11, "quince"), (12, "")]
    rows = [(i, f"{prose(i, 700)}\n{text.upper()}, {prose(i + 50, 900)}") for i, text in items[:5]]
    parts = items[5][1].split()
    rows += [(20, prose(77, 3000)), (21, prose(5, 40) + " " + " ".join(items[4][1].split()[:60])), (22, f"{prose(6, 90)} too, short! quince"),
             (23, " ".join([*parts[:30], prose(7, 100), *parts[30:]])), *ODD, rows[0]]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def grams(text, size):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    expected = {}
    for item, text in items:
        size = min(len((text or "").split()), 5)
        for doc, whole in rows if size else ():
            share = len(grams(text, size) & grams(whole, size)) / len(grams(text, size))
            if share >= 0.8:
                expected[doc, item] = share
    assert set(expected) == {(i, i) for i in range(5)} | {(1, 10), (22, 8), (22, 11), (23, 5)}
    found = decontamination.find_items(docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == expected and len(found) == len(expected)
    longer = decontamination.find_items(docs(spark, rows), benchmark, least_words=2).collect()
    assert {(r.doc_id, r.item_id) for r in longer} == set(expected) - {(22, 11)}
    assert decontamination.find_items(docs(spark, rows), benchmark.where("false")).count() == 0
    assert decontamination.find_items(docs(spark, []), benchmark).count() == 0


def removed_by_hand(rows, min_words):
    """Lines in runs of at least ``min_words`` words that stood earlier, by comparing all runs."""
    seen, gone = set(), {}
    for doc, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.split()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(" ".join(lines[i].split()) for i in full[a:b + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone.setdefault(doc, set()).update(range(full[a], full[b] + 1))
                    seen.add(run)
    return gone


def test_repeated_runs_equal_brute_force(spark):
    r = random.Random(5)
    line = [prose(i, 1 + i % 6) for i in range(12)]
    rows = [(i, "\n".join(r.choice([*line, "", prose(i * 100 + j, 4)]) for j in range(r.randrange(1, 30)))) for i in range(60)]
    rows += [(60, rows[3][1]), *ODD]
    got = {x.doc_id: x for x in line_runs.delete_repeated_runs(docs(spark, rows), min_words=8).collect()}
    gone = removed_by_hand(rows, 8)
    assert gone and len(got) == len(rows) and got[60].row == "x"
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = "\n".join(x for i, x in enumerate(lines) if i not in gone.get(doc, ()))
        assert got[doc].text == (kept if text is not None else None)
    assert line_runs.delete_repeated_runs(docs(spark, [])).count() == 0


def test_short_last_lines_of_a_repeated_passage_go_too(spark):
    passage = f"{prose(1, 60)}\n\n{prose(2, 30)}\n{prose(3, 5)}"
    rows = [(1, passage), (2, f"{prose(4, 7)}\n{passage}\n{prose(5, 7)}"), (3, passage)]
    got = {x.doc_id: x.text for x in line_runs.delete_repeated_runs(docs(spark, rows)).collect()}
    assert got == {1: passage, 2: f"{prose(4, 7)}\n{prose(5, 7)}", 3: ""}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_full_table():
    r = random.Random(2)
    for _ in range(500):
        a, b = ([r.randrange(4) for _ in range(r.randrange(0, 12))] for _ in range(2))
        d = edit_distance(a, b)
        for most in (0, 1, 3, 12):
            assert near_duplicates.edits_within(a, b, most) == (d if d <= most else None)


def test_near_duplicate_groups(spark):
    rows = [(i, prose(i, 120)) for i in range(20)]
    for i in range(10):
        words = rows[i][1].split()
        for k in (20, 55, 90):
            words[k] = f"edit{i}"
        rows += [(100 + i, " ".join(words)), (200 + i, rows[i][1].upper())]
    reordered = rows[12][1].split()
    rows += [(300, " ".join(reordered[60:] + reordered[:60])), *ODD, (95, "word")]
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs(spark, rows)).collect()}
    expected = {d: d % 100 if 100 <= d < 300 else d for d, _ in rows} | {95: 93}
    assert {d: r.class_id for d, r in got.items()} == expected
    assert near_duplicates.group_near_duplicates(docs(spark, [])).count() == 0


def test_groups_that_share_a_passage_stay_apart(spark):
    """Forty texts of one passage and four different endings, each edited in two places."""
    rows = []
    for i in range(40):
        text = f"{prose(500, 60)} {prose(600 + i % 4, 60)}".split()
        text[i], text[119 - i] = f"edit{i}", f"other{i}"
        rows.append((i, " ".join(text)))
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs(spark, rows)).collect()}
    assert got == {i: i % 4 for i in range(40)}


def test_near_copies_are_found_among_many_texts_with_one_passage(spark):
    """Two versions each of fifty texts; only the passage that all have in common is free of edits."""
    rows = []
    for i in range(50):
        own = prose(700 + i, 60).split()
        edited = [f"edit{i}" if k % 4 == 0 else word for k, word in enumerate(own)]
        rows += [(i, " ".join([prose(699, 140), *own])), (100 + i, " ".join([prose(699, 140), *edited]))]
    for part in (rows, rows[:20]):
        got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs(spark, part)).collect()}
        assert got == {d: d % 100 for d, _ in part}


def test_no_link_is_missed_among_many_texts_with_one_passage(spark):
    """Versions that agree in the common passage and in a third of their own words: just similar enough."""
    rows = []
    for i in range(30):
        own = [f"own{i}word{k}" for k in range(60)]
        versions = ([f"edit{i}{side}{k}" if k % 3 == part else word for k, word in enumerate(own)] for part, side in enumerate("ab"))
        rows += [(i + 100 * part, " ".join([prose(699, 140), *words])) for part, words in enumerate(versions)]
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs(spark, rows)).collect()}
    assert got == {d: d % 100 for d, _ in rows}
    kept = corpus_pipeline.one_of_each_group(spark, docs(spark, rows), "").collect()
    assert {r.doc_id for r in kept} == set(range(30))


def test_similar_texts_share_a_rare_word():
    r = random.Random(4)
    counts = near_duplicates.np.array([r.randrange(50) for _ in range(9)])
    for _ in range(2000):
        a = [r.randrange(9) for _ in range(r.randrange(5, 25))]
        b = [r.randrange(9) if r.random() < 0.15 else x for x in a if r.random() > 0.05] or [0]
        if edit_distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9):
            x, y = (set(near_duplicates.rare_words(near_duplicates.np.array(t, "uint16"), counts, 0.8).tolist()) for t in (a, b))
            assert x & y
            assert len(x & y) >= near_duplicates.common_words(0.8) or len(b) < near_duplicates.RUN_WORDS


def test_texts_of_the_same_common_words_are_not_compared():
    r = random.Random(5)
    np, rare = near_duplicates.np, near_duplicates.rare_words
    texts = [set(rare(np.array([r.randrange(1000) for _ in range(200)], "uint16"), np.zeros(1000, int), 0.8).tolist()) for _ in range(30)]
    assert all(len(a & b) < near_duplicates.common_words(0.8) for i, a in enumerate(texts) for b in texts[:i])


def test_only_longest_conversations_are_rendered(spark):
    # Chat turns invented for the test.
    turns = [(c, t, role, f"say {t}") for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t, role in zip(range(n), ["user", "assistant"] * 2)]
    turns += [(5, 0, "user", "say 1"), (5, 0, "user", "say 1"), (6, None, None, None), (None, 0, "user", "lost")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in chats.render_longest(df).collect()}
    assert set(got) == {2, 5, 6} and got[2].copies == 2 and got[2].turns == 4 and got[5].turns == 1
    assert got[5].rendered == "<|im_start|>user\nsay 1<|im_end|>\n" and got[6].rendered == "<|im_start|>unknown\n<|im_end|>\n"
    assert chats.render_longest(df.where("false")).count() == 0


def test_fingerprints_follow_edits(spark):
    rows = [(i, prose(i, 150)) for i in range(30)]
    edited = rows[0][1].rsplit(" ", 6)[0]
    df = docs(spark, rows + [(40, rows[0][1]), (41, edited), *ODD])
    lexicon = fingerprints.learn_lexicon(df, most=0.5)
    known = {w for _, t in rows for w in t.split()}
    assert 0 < len(lexicon) <= len(known) + 2
    got = {r.doc_id: r.fp for r in fingerprints.add_fingerprints(df.select("doc_id", "text"), lexicon, {"text": "fp"}).collect()}
    assert got[0] == got[40] and got[90] == got[91] and len({len(x) for x in got.values()}) == 1
    assert fingerprints.likeness(got[0], got[41]) > 0.5 > fingerprints.likeness(got[0], got[1])
    assert len(fingerprints.learn_lexicon(df.where("false"))) == 0


def test_segmentations_are_lossless_and_follow_the_key(spark):
    rows = [(i, t) for i, t in enumerate(["  two  spaces ", "▁ literal", "日本語 ñandú\t\n", "a" * 3000, "", None, prose(1, 200)])]
    df = docs(spark, rows)
    encoded = pieces.encode_sampled(df, MODEL)
    decoded = {r.doc_id: r for r in pieces.decode_pieces(encoded, MODEL).collect()}
    assert {d: r.text for d, r in decoded.items()} == dict(rows)
    again = {r.doc_id: r.pieces for r in pieces.encode_sampled(df.repartition(3), MODEL).collect()}
    assert again == {d: r.pieces for d, r in decoded.items()}
    other = {r.doc_id: r.pieces for r in pieces.encode_sampled(df, MODEL, seed=1).collect()}
    assert other[6] != again[6]
    with pytest.raises(KeyError):
        pieces.Pieces(MODEL).decode([10**6])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    item = prose(500, 30)
    # One document each: clean, copied, contaminated, without letters; the last is a copy with blank lines.
    rows = [(1, prose(1, 90)), (2, prose(2, 90)), (3, prose(1, 90)), (4, f"{prose(4, 80)} {item}"), (5, "12 34"), (6, f"{prose(1, 90)}\n\n\n")]
    table = spark.createDataFrame([(d, t, "en", "s", len(t)) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1]}
