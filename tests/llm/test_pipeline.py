"""The corpus pipeline: what each stage must take out, and what must stay."""

import corpus_pipeline
from stratocast.llm.segmentation import decode_ids, default_model


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    # Made-up documents; the words differ so that only the planted cases are alike.
    def story(name, n=80):
        return " ".join(f"the {name}{i % 9} walks to the old {name} house and back" for i in range(n // 10)) + f" {name} end"

    question = "which river runs past the seven old mills below the western hills today"
    passage = " ".join(f"common{i} words" for i in range(30))
    texts = {
        1: story("baker"),
        2: story("baker") + " again",  # near copy of 1
        3: story("miller"),
        4: "1234 !!! 5678",  # no letters
        5: f"{story('sailor')} {question} {story('sailor')}",  # holds a benchmark passage
        6: f"{story('hunter')} {passage}",
        7: f"{story('weaver')} {passage} {story('weaver')}",  # repeats a passage of 6
        8: None,
    }
    spark.createDataFrame([(i, t, "en", "x", 1) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = result.collect()
    assert {r.doc_id for r in rows} == {1, 3, 6, 7}
    assert all(r.decoded for r in rows) and {r.sample for r in rows} == {0, 1}
    left = {r.doc_id: r.text for r in decode_ids(result.where("sample = 0"), default_model()).collect()}
    assert left[6].split() == texts[6].split()
    assert left[7].split() == texts[7].replace(f"end {passage}", "").split()  # both have "end" before the passage
    assert corpus_pipeline.run(spark, _without_rows(spark, tmp_path)).count() == 0


def _without_rows(spark, folder):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{folder}/none/{table}.parquet")
    return f"{folder}/none"
