"""The whole corpus pipeline on a small made-up table with odd rows and clashing column names."""

import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    prose = lambda n: " ".join(word() for _ in range(n))
    leak, copy = prose(30), prose(60)
    texts = [prose(80) for _ in range(12)] + [copy, copy, f"{prose(5)} {leak} {prose(5)}", "", None]
    rows = [(n, t, "en", f"s{n % 3}", n * 10, 0.5, "x") for n, t in enumerate(texts)]
    rows += [(None, copy, None, None, 1, None, None), (None, prose(50), None, None, 2, None, None), rows[0]]
    schema = "doc_id bigint, text string, lang string, source string, row_id int, toxicity_score double, cut string"
    docs = spark.createDataFrame(rows, schema)
    folder = str(tmp_path)
    spark.createDataFrame([("q1", leak), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(n, 0) for n in range(9)] + [(None, 1)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    given = {(r["doc_id"], r["text"], r["row_id"]) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {(r["doc_id"], r["text"], r["row_id"]) for r in kept.collect()} <= given, name
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(r["text"] or "" for r in unique) == sorted({r["text"] or "" for r in docs.collect()})
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder).collect()
    assert len(clean) == len(rows) - 1 and 14 not in {r["doc_id"] for r in clean}
    assert corpus_pipeline.drop_toxic(spark, docs, folder).columns == docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids", "decoded_sha256"]
    assert {r["doc_id"] for r in result.collect()} <= {r[0] for r in rows} - {13, 14}
