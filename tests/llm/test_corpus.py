"""The corpus operators against plain restatements of what they promise, on small invented rows."""

import hashlib
import math
import os
import random
import re
import sys
import tempfile
from array import array
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from shelfline.llm import bpe, chats, ctw, decontaminate, lines, pii, quality, simhash, tokenfiles, toxicity
from shelfline.llm.words import WordSplitter, WordTable
from shelfline.operators.components import component_labels

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def spark():
    from shelfline.session import local_session

    s = local_session(app_name="corpus-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-tests-"))
    return s


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# Invented texts: long and short ones, copies, near copies, repeated lines, signs, nothing at all.
def invented():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "Mi", "té", "ru", "s"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 9, 40, 80, 400, 9000)]
    texts += [texts[5], texts[5] + " more", texts[6].replace(" ", "\n", 30), texts[4] + "\n" + texts[4]]
    texts += [None, "", "   ", "\x00 \x1c a b", "a  b\n \n c ", "<|endoftext|> x", "日本語 🙂 text"]
    return [(i, t, ("en", "fr", None)[i % 3], f"s{i % 2}", "clash") for i, t in enumerate(texts)]


SCHEMA = "doc_id bigint, text string, lang string, source string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = invented()
    return spark.createDataFrame(rows + [(None, "no key here", "en", "s0", "clash"), rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_join_long_chains(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(10, 400)] + [(3, 3), (None, 4), (7, 5), (5, 7)],
                                  "src bigint, dst bigint")
    found = {r.vertex: r.label for r in component_labels(edges).collect()}
    assert found == {i: 10 for i in range(10, 401)} | {5: 5, 7: 5}


def test_simhash_groups_equal_all_pairs_comparison(spark, docs, empty):
    def fingerprint(text):
        words = SPACE.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = defaultdict(lambda: math.inf)
    for r, g in zip(rows, group):
        least[g] = min(least[g], math.inf if r.doc_id is None else r.doc_id)
    expected = Counter((r.doc_id, p, None if least[g] == math.inf else least[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in got) == expected
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_bit_sliced_comparison_in_chunks(spark):
    rng = random.Random(2)
    values = sorted({rng.choice([7, 1 << 63, 0xFFFF0000FFFF]) ^ sum(1 << rng.randrange(64) for _ in range(3))
                     for _ in range(400)})
    near = lambda a, b: (a ^ b).bit_count() <= 2
    group = {v: v for v in values}
    for _ in range(30):
        for v in values:
            group[v] = min(group[w] for w in values if near(v, w))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for chunk in (16, 4096):
        found = {r.vertex % 2 ** 64: r.label for r in component_labels(simhash.near_links(frame, 2, chunk)).collect()}
        pairs = {(group[v], found.get(v, v)) for v in values}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_quality_statistics_and_outliers(spark, docs, empty):
    for r in quality.quality_verdicts(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        words = SPACE.findall(text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {i + k for i, w in enumerate(runs) if runs.count(w) > 1 for k in range(8)} if len(runs) < 999 else set()
        full = [x for x in text.split("\n") if SPACE.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(twice))
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    assert quality.quality_verdicts(empty).count() == 0
    # Invented prose with a tenth of junk made of signs: the junk must not widen the limits.
    rng = random.Random(1)
    prose = lambda sign: " ".join(rng.choice(["moon", "river", "an", "Those", "walk."]) + sign for _ in range(60))
    many = [(i, prose("$%*" if i % 10 == 0 else ""), "en", "s", "") for i in range(400)]
    kept = {r.doc_id for r in quality.quality_verdicts(spark.createDataFrame(many, SCHEMA)).where("kept").collect()}
    assert not any(i % 10 == 0 for i in kept) and len(kept) > 350


def test_language_model_scores(spark, docs, empty):
    from pyspark.sql import functions as F

    held = F.col("doc_id") % 5 == 1
    rows = docs.collect()
    tokens = [(r.text or "").encode().lower().split() + [b""] for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens) if r.doc_id is None or r.doc_id % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    expected = Counter((r.doc_id, len(t), sum(counts[w] > 0 for w in t),
                        round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), 5))
                       for r, t in zip(rows, tokens))
    results = [ctw.text_scores(docs, held, head_words=h, head_grams=h).collect() for h in (5, 100_000)]
    for found in results:  # the split between frequent and joined words changes nothing
        assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found) == expected
        assert all(r.score < 0 and r.train_tokens == n for r in found)
    assert sorted(round(r.score, 5) for r in results[0]) == sorted(round(r.score, 5) for r in results[1])
    assert ctw.text_scores(empty, held).count() == 0


def test_context_tree_is_a_distribution_and_learns():
    words, depth = [b"banana", b"bandana", b"cabana", b""], 3
    grams, _ = next(ctw.text_grams(words, depth))
    levels = []
    for d in range(depth + 1):
        found, n = np.unique(grams & np.uint64((1 << 8 * (d + 1)) - 1), return_counts=True)
        levels.append((found, n * 50.0))
    tree = ctw.ContextTree(levels)
    for context in (b"ban", b"zzz"):
        start = np.uint64(int.from_bytes(context + b"\0", "big"))
        assert math.isclose((10 ** tree.log10(start | np.arange(256, dtype=np.uint64))).sum(), 1, rel_tol=1e-6)
    score = lambda w: tree.log10(next(ctw.text_grams([w], depth))[0]).sum()
    assert score(b"banana") > -1.5 > score(b"xqzzkv")


def test_language_model_keeps_all_contexts_across_words(spark, docs):
    from pyspark.sql import functions as F

    added = ("one two " * 30, "one two one two one two", "two two two one one one")
    rows = docs.collect() + [(100 + i, text, None, None, None) for i, text in enumerate(added)]
    texts = [(r[1] or "").encode() for r in rows]
    grams, text = next(ctw.text_grams(texts, 5))
    levels = [np.unique(grams & ctw.low_bytes(d + 1), return_counts=True) for d in range(6)]
    score = np.bincount(text, ctw.ContextTree([(g, n.astype(float)) for g, n in levels]).log10(grams))
    found = ctw.text_scores(spark.createDataFrame(rows, SCHEMA), F.lit(False), head_grams=50).collect()
    assert np.allclose(sorted(r.score for r in found), sorted(score), rtol=1e-5)
    assert score[-2] > score[-1] + 0.1  # the order of words counts


def test_tokenizer_round_trip(spark, docs, empty):
    library = Tokenizer.from_file(FILE)
    automaton = bpe.TokenAutomaton(Path(FILE).read_text(encoding="utf-8"))
    table = WordTable(automaton.splitter, lambda new: [array("i", automaton.encode_word(w)).tobytes() for w in new],
                      size=100)
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab  \n'stthe ingAB.,-é1") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    ascii_signs = "".join(map(chr, range(128)))  # every one, alone and beside its neighbours
    for text in [*texts, "a" * 50, "   ", " <|endoftext|>  x", ascii_signs, " ".join(ascii_signs), ascii_signs + "é"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert array("i", table.look_up(text)).tolist() == ids  # a table of 100 words is often full
    assert automaton.decode([automaton.ids[b"\xc3"]]) == "�"
    found = bpe.decode_ids(bpe.encode_texts(docs, FILE), FILE).collect()
    expected = Counter((r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids), r.text or "")
                       for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == expected
    assert bpe.decode_ids(bpe.encode_texts(empty, FILE), FILE).count() == 0


def test_many_texts_are_looked_up_together():
    """The words, contractions and blanks of joined texts are those of each text alone."""
    calls = []
    table = WordTable(WordSplitter(["<|end|>"]), lambda new: calls.append(len(new)) or [w.encode() + b"|" for w in new])
    rng = random.Random(5)
    signs = " '  '\n\tstmdrevla7.!,\x1cé١½\xa0\u3000\x85中😀\u0301"
    texts = ["".join(rng.choices(signs[:23 if i // 9 % 2 else None], k=rng.choice([0, 1, 2, 5, 30]))) for i in range(9000)]
    texts[7] = "a <|end|> 's"
    alone = [table.look_up(text) for text in texts]
    assert table.look_up_all(texts, characters=60) == alone == table.look_up_all(texts)
    table.known.clear()
    calls.clear()
    assert table.look_up_all(texts[8:]) == alone[8:]
    assert len(calls) == 1  # one call for the new words of all texts


def test_token_files(spark, docs, empty):
    library = Tokenizer.from_file(FILE)
    for frame in (docs, empty):
        folder = tempfile.mkdtemp(prefix="token-files-") + "/out"
        tokenfiles.write_token_files(frame, folder, FILE)
        found = sorted(tokenfiles.read_token_files(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in found] == sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is not None, i))
        text = {r.doc_id: r.text for r in frame.collect()}
        at = 0
        for r in found:
            ids = [*library.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 0]
            assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
            at += len(ids)
    values, counts = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1, 5], np.uint32), np.array([5, 0, 3])
    control, data, *_ = tokenfiles.pack(values, counts)
    assert tokenfiles.unpack(control, data, counts).tolist() == values.tolist()


def test_toxicity_learns_and_keeps_rows(spark, empty):
    rng = random.Random(3)
    # Invented words; "grobble" and its forms stand for insults.
    plain = lambda: " ".join(rng.choice(["sun", "tree", "lake", "bird", "stone", "wind"]) for _ in range(rng.randint(5, 200)))
    rude = lambda: plain() + f" grobble{rng.choice(['s', 'd', 'r', ''])} " + plain()
    rows = [(i, rude() if i % 4 == 0 else plain(), None, "s", "") for i in range(400)]
    frame = spark.createDataFrame([*rows, (900, None, None, None, None), (None, "", "", "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, None)],
                                   "doc_id bigint, toxic int")
    network = toxicity.train_toxicity(frame, labels)
    found = toxicity.score_toxicity(frame, network).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    right = sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and 300 <= r.doc_id < 400)
    assert right >= 95
    assert toxicity.score_toxicity(empty, network).columns == [*empty.columns, "score"]


def test_maximal_conversations(spark):
    # Invented chat turns: 1 and 2 are earlier snapshots of 3, 4 repeats 3, 5 branches off.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, i, *t) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i, t in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", None), (5, 1, "assistant", None), (None, 0, None, "alone")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in chats.render_conversations(frame, start="<", end=">").collect()}
    assert found == {3: (3, "<user\nhi>\n<assistant\nhello>\n<user\nbye>"), 5: (2, "<user\nhi>\n<assistant\n>"),
                     None: (1, "<unknown\nalone>")}
    assert chats.render_conversations(frame.limit(0)).count() == 0


def test_boilerplate_lines(spark, empty):
    rows = [(i, f"Menu\nown line {i}\n\n Menu \nshared by two {i // 2}", None, f"site{i % 12}", "x") for i in range(24)]
    rows += [(30, None, None, "site1", "x"), (None, "Menu", None, "site2", "x"), (31, "Menu", None, None, "x")]
    found = {r.doc_id: r.text for r in lines.remove_boilerplate(spark.createDataFrame(rows, SCHEMA), sites=10).collect()}
    assert found[0] == rows[0][1] and found[30] is None and found[None] == "Menu" and found[31] == ""
    assert all(found[i] == f"own line {i}\n\nshared by two {i // 2}" for i in range(1, 24))
    assert lines.remove_boilerplate(empty).columns == empty.columns


def test_personal_data():
    # Invented addresses and numbers.
    text = "mail a.b@c-d.example.org or 10.0.0.255, 1.2.3.256; +1 (017) 555-7713, 4111 1111 1111 1111, 4111111111111112"
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.plain_spans(text)] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111")]
    for hidden, kind in (("write jo.e at example dot com now", "email"), ("jоe@exаmple.com", "email"),
                         ("plus one two three four five five five one two one two", "phone"),
                         ("jo​e [at] example (dot) com", "email"),
                         ("+1 five five five 123 4567", "phone"), ("call (+1 five, or +1 (five five five) 123 4567)", "phone"),
                         ("write to name at example.com.", "email")):
        assert [pii.KINDS[k] for _, k, _ in pii.hidden_spans(hidden, pii.plain_spans(hidden))] == [kind]
    for plain in ("look at the dot. one two", "visit us at example.com", "we stayed at home.Then at 10.30 we left"):
        assert pii.hidden_spans(plain, []) == []
    assert pii.plain_spans("1" * 50_000 + "@" * 50_000 + "." * 50_000) == []


def test_benchmark_search_equals_plain_search(spark, docs, empty):
    words = decontaminate.words_of
    long = docs.where("doc_id = 6").first().text
    items = [(1, " ".join(long.split()[5:30])), (2, " ".join(long.split()[20:33])), (3, "KALO, more"), (4, None), (5, ""),
             (None, "text")]
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    owners = defaultdict(set)
    for item, text in items:
        w = words((text or "").encode())
        for at in range(max(1, len(w) - 9) if w else 0):
            owners[tuple(w[at:at + 10])].add(item)
    expected = Counter()
    for r in docs.collect():
        w, hit, found = words((r.text or "").encode()), set(), set()
        for at in range(len(w)):
            for n in {len(o) for o in owners}:
                if at + n <= len(w) and tuple(w[at:at + n]) in owners:
                    hit |= set(range(at, at + n))
                    found |= owners[tuple(w[at:at + n])]
        expected[r.doc_id, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))] += 1
    for block in (7, 100_000):
        found = decontaminate.benchmark_hits(docs, frame, block_rows=block).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    assert decontaminate.benchmark_hits(empty, frame).count() == 0
    assert decontaminate.benchmark_hits(docs, frame.limit(0)).where("n_hit > 0").count() == 0


def test_pipeline_filters_rows_not_ids(spark, tmp_path):
    # Invented texts: copies and benchmark passages on rows with missing and repeated ids.
    passage = "the quick brown fox jumps over the lazy dog near the river bank"
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    other = [" ".join(f"{w}{i}" for i in range(40)) for w in ("ka", "lo", "mi", "ru")]
    kept = lambda stage, rows: sorted(
        ((r.doc_id, r.text) for r in stage(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()), key=str)
    row = lambda doc_id, text: (doc_id, text, "en", "s0", "x")
    rows = [row(None, f"so {passage}"), row(None, other[0]), row(7, passage), row(7, other[1])]
    assert kept(corpus_pipeline.drop_contaminated, rows) == [(7, other[1]), (None, other[0])]
    rows = [row(None, other[0]), row(3, other[0]), row(3, other[0]), row(5, other[0]), row(5, other[1]),
            row(None, other[2]), row(None, other[2]), row(3, other[3])]
    assert kept(corpus_pipeline.drop_near_duplicates, rows) == [(3, other[0]), (3, other[3]), (5, other[1]), (None, other[2])]


def test_pipeline_decodes_its_token_ids(spark, docs):
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    found = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert Counter((r.doc_id, r.decoded_sha256) for r in found) == Counter((r.doc_id, digest(r.text)) for r in docs.collect())
