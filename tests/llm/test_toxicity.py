from deliverylens.llm.corpus import read_table
from deliverylens.llm.toxicity import SeverityModel, fit_severity


def test_held_out_labels(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.1", "documents")
    labels = read_table(spark, f"{data_dir}/sf0.1", "labels")
    model = fit_severity(docs, labels.where("doc_id % 3 > 0"))
    assert model.offsets == sorted(model.offsets, reverse=True) and len(model.offsets) == 2
    scored = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", model.severity().alias("s"))
    rows = [(r.toxic, r.s.p_toxic >= 0.5, r.s.expected_severity) for r in scored.collect()]
    caught = [p for toxic, p, _ in rows if toxic]
    wrong = [p for toxic, p, _ in rows if not toxic]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.005 * len(wrong)
    assert all(0 <= s <= 2 for _, _, s in rows)


def test_odd_rows(table, spark):
    # made-up labelled rows: one word tells the toxic texts
    docs = table([(i, f"fine words {i}" + " idiot" * (i % 2) * (1 + i % 5)) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None), (999, 1)],
                                   "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    odd = table([(1, None), (2, ""), (3, "Idiot IDIOT idiot"), (4, "x " * 50000), (None, "idiot"), (6, "idiot"),
                 (7, "fine words idiot"), (8, "fine words idiot " * 50), (9, "fine words 1 idiot idiot")])
    found = {r.doc_id: r.s for r in odd.select("doc_id", model.severity().alias("s")).collect()}
    assert found[1].p_toxic == found[2].p_toxic == found[4].p_toxic == 0
    assert found[6].p_toxic > 0.5 and found[6] == found[None]
    # severity is a matter of shares: repeating a text changes nothing, more telling words do
    assert found[3] == found[6] and found[7] == found[8]
    assert found[9].expected_severity > found[7].expected_severity


def test_nothing_to_learn_from(table, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_severity(table([(1, "a")]), none)
    assert model == SeverityModel({}, [0.0])
    assert table([(1, "a")]).select(model.severity().alias("s")).first().s.expected_severity == 0
