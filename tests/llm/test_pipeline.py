from corpus_pipeline import STAGES, run

from deliverylens.llm.corpus import read_table, written


def test_stages_keep_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = read_table(spark, folder, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0]
    assert run(spark, folder).count() == sizes[-1]


def test_odd_rows_pass_every_stage(spark, data_dir, rnd):
    # made-up documents whose extra columns carry names that stages use themselves
    text = lambda: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(60))
    long, first, second, third = " ".join(text() for _ in range(400)), text(), text(), text()
    rows = [(1, first, 10), (1, first, 10), (1, first, 10), (2, first + " end", 20), (3, second, 30), (3, third, 31),
            (4, None, 40), (5, "", 50), (None, "no id at all", 60), (6, long, 70)]
    docs = spark.createDataFrame([(i, t, n, "s", "k") for i, t, n in rows],
                                 "doc_id long, text string, severity int, component_id string, kept string")
    folder = f"{data_dir}/sf0.001"
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "odd")
        assert docs.columns == ["doc_id", "text", "severity", "component_id", "kept"], name
    found = sorted(((r.doc_id or 0, r.severity, r.text or "") for r in docs.collect()))
    assert found == [(0, 60, "no id at all"), (1, 10, first), (3, 30, second), (3, 31, third), (4, 40, ""), (5, 50, ""),
                     (6, 70, long)]
    assert STAGES[-1][1](spark, docs, folder).count() == 7
    none = docs.limit(0)
    for _, stage in STAGES:
        none = written(stage(spark, none, folder), "none")
    assert none.count() == 0
