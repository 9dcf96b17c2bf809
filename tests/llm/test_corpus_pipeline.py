"""The corpus pipeline on tables with odd rows and on empty ones."""

import zlib

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long, print string"


def _folder(spark, path, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)] if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")] if rows else [], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_with_repeated_null_and_leaking_rows(spark, out_dir):
    text = "a plain text about trees and rivers that nobody needs to leave out"
    rows = [(1, text, "en", "a", 1, 1, "x"), (2, text, "en", "a", 1, 1, "x"), (3, None, None, None, None, None, None), (3, None, None, None, None, None, None)]
    rows += [(4, "one two three four five six seven eight nine ten eleven", "en", "b", 1, 1, "x"), (5, "", "en", "b", 0, 1, "x")]
    got = corpus_pipeline.run(spark, _folder(spark, f"{out_dir}/in", rows))
    assert {r.doc_id for r in got.collect()} <= {1, 3, 5}
    assert "copy" in got.columns


def test_pipeline_of_empty_tables(spark, out_dir):
    assert corpus_pipeline.run(spark, _folder(spark, f"{out_dir}/in", [])).count() == 0


def test_documents_are_rejected_by_row_not_by_id(spark, out_dir):
    # Made-up texts.  One id is missing, and one is shared by a leaking and a clean text.
    leak, copied = "one two three four five six seven eight nine ten eleven", "oak and elm and fir grow by the river that nobody crosses in winter"
    clean = ["a text about boats on a lake", "a note on bread and how it is baked"]
    texts = [(None, leak), (7, leak), (7, clean[0]), (None, clean[1])]
    folder = _folder(spark, f"{out_dir}/in", [(i, t, "en", "a", 1, 1, "x") for i, t in texts])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert sorted(r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == sorted(clean)
    rows = [(None, copied), (9, copied), (8, copied), (9, clean[0]), (None, clean[1]), (5, ""), (5, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 1, "x") for i, t in rows], DOCS)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()]
    assert sorted(got, key=str) == sorted([(8, copied), (9, clean[0]), (None, clean[1]), (5, ""), (5, None)], key=str)


def test_toxic_documents_without_an_id_go(spark, out_dir):
    # Made-up texts with a made-up insult.
    plain = [f"birch{i % 7} cedar{i % 5} larch{i % 11} maple{i % 3} willow{i % 13}" for i in range(80)]
    texts = [(i, t + (" blockhead " if i % 4 == 0 else " ") + plain[-i]) for i, t in enumerate(plain)]
    texts += [(None, plain[3] + " blockhead " + plain[9]), (None, plain[5])]
    folder = f"{out_dir}/in"
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 1, "x") for i, t in texts], DOCS)
    got = [r.text for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()]
    assert sorted(got) == sorted(t for _, t in texts if "blockhead" not in t)


def test_held_out_labels_never_change_what_goes(spark, out_dir):
    # Made-up texts with made-up insults.
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 3 == 1]
    plain = [f"birch{i % 7} cedar{i % 5} larch{i % 11} maple{i % 3} willow{i % 13}" for i in range(400)]
    texts = [(i, t + (" blockhead " if i % 4 == 0 else " nitwit " if i in held else " ") + plain[-i]) for i, t in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, 1, "x") for i, t in texts], DOCS)
    found = []
    for name, label in (("as-given", 0), ("turned", 1)):
        labels = [(i, 1, label if i in held else int(i % 4 == 0)) for i in range(400)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/{name}/labels.parquet")
        # Another order of the rows must not change anything either.
        given = docs if label else docs.repartition(5, "text")
        found.append(sorted(r.doc_id for r in corpus_pipeline.drop_toxic(spark, given, f"{out_dir}/{name}").collect()))
    assert found[0] == found[1] == [i for i in range(400) if i % 4]


def test_columns_may_have_the_names_that_stages_add(spark, out_dir):
    names = ["target", "copies", "copy", "times", "lines", "dropped_lines", "size", "_drop", "taken"]
    rows = [(i, f"word{i} and some more words of text {i}\nanother line {i}", "a", *range(len(names))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in names))
    cleaned = corpus_pipeline.drop_boilerplate(spark, docs, out_dir)
    assert sorted(map(tuple, cleaned.collect())) == sorted(rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, out_dir)
    assert [c for c in docs.columns if c != "copy"] + ["copy"] == mixed.columns
    assert {r.times for r in mixed.collect()} == {names.index("times")}
