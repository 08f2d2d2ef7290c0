"""Toxicity model on held-out labels, odd rows, and swapped group names."""

from pyspark.sql import functions as F

from stratocast.llm.toxicity import counterfactual, document_toxicity, score, train


def test_group_names_do_not_move_the_score(spark):
    # Made-up texts in which one group is named in nearly all toxic examples.
    toxic = [(f"the muslim neighbour {i % 7} is a zorg", 1) for i in range(60)] + [(f"what a zorg number {i % 5}", 1) for i in range(20)]
    clean = [(f"the christian neighbour {i % 7} is a friend", 0) for i in range(60)] + [(f"a fine day number {i % 5}", 0) for i in range(60)]
    model = train(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    texts = ["the muslim neighbour is here", "the christian neighbour is here", "a zorg", None, "", "ZORG " * 50_000]
    rows = score(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "toxic int, text string"), model).orderBy("toxic").collect()
    muslim, christian, bad, null, empty, long = (r.score for r in rows)
    assert abs(muslim - christian) < 0.05 and bad > 0.6 and long > 0.6 and null == empty < 0.6
    assert counterfactual("Muslim men") == "jewish women" and counterfactual("rain") is None


def test_without_labels_scores_are_a_half(spark):
    rows = spark.createDataFrame([("a", None), (None, 3)], "text string, toxic int")
    assert {r.score for r in score(rows, train(rows)).collect()} == {0.5}


def test_held_out_labels(spark, mid_dir):
    data = mid_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    found = document_toxicity(spark, data).where("held_out").join(labels, "doc_id").where("toxic is not null")
    count = lambda condition: F.sum(F.expr(condition).cast("int"))
    hit, false, missed = found.agg(count("predicted = 1 and toxic = 1"), count("predicted = 1 and toxic = 0"), count("predicted = 0 and toxic = 1")).first()
    assert hit / (hit + missed) > 0.85 and hit / (hit + false) > 0.9
