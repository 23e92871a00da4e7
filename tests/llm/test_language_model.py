import pytest

from deliverylens.llm.corpus import read_table
from deliverylens.llm.language_model import judge_quality


def test_held_out_labels(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0").select("doc_id")
    found = judge_quality(docs, trusted)
    assert found.count() == docs.count()
    rows = found.join(labels.where("doc_id % 2 = 1 and toxic = 0"), "doc_id").select("quality", "good").collect()
    good, bad = ([r.good for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.93 * len(good) and sum(bad) <= 0.5 * len(bad)


def test_odd_rows(table, spark):
    docs = table([(i, "a quiet text about nothing at all " * (1 + i % 3)) for i in range(50)]
                 + [(60, None), (61, ""), (62, "#% $& " * 20), (None, "a quiet text")])
    docs = docs.drop("row").withColumnRenamed("items", "lang")
    ids = spark.createDataFrame([(i,) for i in range(40)] + [(None,), (3,)], "doc_id long")
    found = {r.doc_id: r for r in judge_quality(docs, ids).collect()}
    assert len(found) == 54 and found[45].good
    assert found[60].perplexity is None and not found[61].good and not found[62].good
    assert judge_quality(docs.limit(0), ids).count() == 0
    assert not any(r.good for r in judge_quality(docs, ids.limit(0)).collect())


def test_unknown_words_are_not_good(spark, data_dir, rnd):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 and toxic = 0").select("doc_id")
    # made-up noise: words of random letters, in the language of real documents and in one without any
    noise = [(-i, " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=rnd.randint(3, 9))) for _ in range(300)), lang)
             for i, lang in enumerate(["en", "en", "xx"], 1)]
    docs = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(noise, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in judge_quality(docs, trusted).collect()}
    assert not any(found[i].good for i, _, _ in noise)


def test_cache_changes_no_result(table, spark, rnd):
    docs = table([(i, " ".join(f"w{int(rnd.paretovariate(0.7))}" for _ in range(40))) for i in range(60)])
    docs = docs.drop("row").withColumnRenamed("items", "lang")
    ids = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    one, other = ({r.doc_id: r.perplexity for r in judge_quality(docs, ids, cached=n).collect()} for n in (1, 10**6))
    assert one == pytest.approx(other)
