import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, whole string, copies int, _copy int, col int"


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(120))
    texts = {k: prose() for k in range(30)}
    # The credential is made up for the test.
    texts[3] += " password=q7w8e9r0t1y2u3i4"
    rows = [(k, text, "ab"[k % 2]) for k, text in texts.items()]
    rows += [(100, texts[5], "a"), (101, texts[6] + " more", None), (102, None, "a"), (103, "", None), (104, "same words " * 90, "b"), (None, prose(), "b")]
    docs = spark.createDataFrame([(*row, 1, "w", 2, 3, 4) for row in rows], SCHEMA)
    stages = dict(corpus_pipeline.STAGES)

    good = stages["quality_rules"](spark, docs, "")
    assert {row.doc_id for row in good.collect()} == {*texts, 100, 101, None}
    unique = stages["near_dedup"](spark, good, "")
    assert {row.doc_id for row in unique.collect()} == {*texts, None}
    masked = stages["secret_scans"](spark, unique, "")
    changed = {row.doc_id: row for row in masked.collect()}
    assert changed[3].text == texts[3].rsplit(" ", 1)[0] + " [SECRET]" and changed[3].n_chars == len(changed[3].text)
    assert all(changed[k].text == text for k, text in texts.items() if k != 3)
    mix = stages["source_mix"](spark, masked, "")
    assert good.columns == unique.columns == masked.columns == mix.columns == docs.columns
    assert {row.doc_id for row in mix.collect()} <= {*texts, None}

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in mix.collect()}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_that_share_an_id_or_lack_one_are_told_apart(spark):
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(80))
    one, two, three, four = prose(), prose(), prose(), prose()
    rows = [(7, one, "a"), (7, two, "a"), (7, two, "a"), (None, three, "a"), (None, four, "a"), (None, four + " more", "a"), (8, one, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stages = dict(corpus_pipeline.STAGES)
    unique = stages["near_dedup"](spark, docs, "")
    found = sorted((row.doc_id, row.text.removesuffix(" more")) for row in unique.collect() if row.doc_id is not None)
    assert found == sorted([(7, one), (7, two)])
    assert sorted(row.text.removesuffix(" more") for row in unique.where("doc_id is null").collect()) == sorted([three, four])
    # A lone source gives each document once.
    assert stages["source_mix"](spark, unique, "").exceptAll(unique).count() == 0 == unique.exceptAll(stages["source_mix"](spark, unique, "")).count()
