"""Language models against direct formulas, held-out accuracy, and odd rows."""

from math import isclose

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stratocast.llm.language import discount, document_languages, gram_stream, identify, kneser_ney, letters, log_probabilities, train


def test_probabilities_sum_to_one():
    text = pa.array(["abra cadabra, abracadabra!", "bar car cab", None, "42"])
    grams = np.concatenate([key for _, key, _ in gram_stream(text, letters())])
    keys, counts = np.unique(grams, return_counts=True)
    levels = [(keys, counts)]
    for order in (3, 2, 1):
        levels.append(np.unique(levels[-1][0] & np.uint64((1 << 16 * order) - 1), return_counts=True))
    discounts = [discount((n == 1).sum(), (n == 2).sum()) for _, n in reversed(levels)]
    model = kneser_ney(keys, counts, levels[-1], discounts)
    for context in (0x0001_0001_0001, 0x0061_0062_0072, 0x0062_0072_0061, 0x0001_007A_007A):
        every = (np.uint64(context) << np.uint64(16)) | np.arange(65_536, dtype=np.uint64)
        assert isclose(np.exp(log_probabilities(model, every)).sum(), 1.0, rel_tol=1e-9)


def test_odd_rows_keep_their_columns(spark):
    texts = [("the cat sat on the mat and the hat " * 3, "en"), ("der hund und die katze auf der matte " * 3, "de"), (None, "en"), ("unlabelled cat", None), ("", "de")]
    documents = spark.createDataFrame([(*t, i) for i, t in enumerate(texts)], "text string, lang string, score int")
    models = train(documents)
    assert models.languages == ["de", "en"]
    odd = ["THE CAT!", "42 %%", None, "", "die matte " * 30_000, "жщюы фцй " * 50]
    rows = identify(spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "score int, text string"), models).orderBy("score").collect()
    assert [r.language.language for r in rows][:5] == ["en", "und", "und", "und", "de"]
    assert [r.language.rejected for r in rows] == [False, True, True, True, False, True]
    assert [r.score for r in rows] == list(range(len(odd)))
    assert {r.language.language for r in identify(documents, train(documents.limit(0))).collect()} == {"und"}


def test_parts_of_models_give_the_same_languages(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    whole, parted = train(documents), train(documents, part_grams=4_000)
    assert len(whole.parts) == 1 and len(parted.parts) > 3
    assert np.allclose(whole.usual, parted.usual) and np.allclose(whole.limit, parted.limit)
    one, many = ({r.doc_id: r.language for r in identify(documents, m).collect()} for m in (whole, parted))
    for key, found in one.items():
        assert found.language == many[key].language and found.rejected == many[key].rejected and isclose(found.score, many[key].score, abs_tol=1e-9)


def test_held_out_accuracy(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = document_languages(spark, mid_dir).join(documents, "doc_id")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    share, rejected, n = found.where("held_out").agg(right, F.avg(F.col("rejected").cast("int")), F.count("*")).first()
    assert n > 100 and share > 0.98 and rejected == 0
