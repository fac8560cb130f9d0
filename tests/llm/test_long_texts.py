"""Long texts take time in proportion to their length; all texts are made up for the tests."""

import time

import pytest

from shelfline.llm import lines, pii


def found(text):
    return [(text[a:b], pii.KINDS[k]) for a, k, b in pii.hidden_spans(text, pii.plain_spans(text))]


@pytest.mark.parametrize("text", ["dot" + " " * 1_000_000, "a at " + "\n" * 1_000_000 + "b.com", "(" * 300_000 + " " * 300_000,
                                  "five " * 200_000, "x [" + " " * 1_000_000 + "at", ("a" + " " * 50) * 20_000 + " dot b"])
def test_long_runs_are_read_once(text):
    began = time.process_time()
    found(text)
    assert time.process_time() - began < 10


def test_digits_spelled_in_part():
    assert found("call +1 202 five five 5 0199 now") == [("+1 202 five five 5 0199", "phone")]
    assert found("call +1 202 555 01 nine nine.") == [("+1 202 555 01 nine nine", "phone")]
    assert found("me  [at]   here [dot]  org, or one 2 three") == [("me  [at]   here [dot]  org", "email")]
    assert found("page 5 one of 7, section two 3") == []


def test_many_shared_lines_in_one_document(spark):
    """Documents of 100,000 lines that many sites share, with a key of two texts and clashing columns."""
    shared = [f"shared line {n}" for n in range(100_000)]
    rows = [(n, "\n".join([f"own {n}", *shared, "", "end", f"own {n}"]), f"site {n}", n) for n in range(5)]
    rows += [(3, "shared line 1\nanother text", "site 3", 9), (None, "shared line 1", "site 9", 9), (7, None, "site 8", 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, _cut int")
    began = time.time()
    result = sorted(((r["doc_id"], r["_cut"], r["text"]) for r in lines.remove_boilerplate(docs, sites=4).collect()), key=str)
    assert time.time() - began < 90
    kept = {n: f"own {n}\n\nown {n}" for n in range(1, 5)} | {0: rows[0][1]}
    assert result == sorted([(n, n, t) for n, t in kept.items()] + [(3, 9, "another text"), (None, 9, "shared line 1"), (7, 9, None)],
                            key=str)
