from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from storelens.llm.tables import distilled, in_sample, stored


def folder_of(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_only_the_result_of_a_distilled_table_stays(spark):
    before = stored(spark.range(5), "before")
    steps = []

    def build():
        steps.append(stored(before.filter("id > 1"), "step"))
        steps.append(distilled(lambda: stored(steps[0].filter("id > 2"), "inner"), "outer"))
        assert folder_of(steps[0]).exists() and folder_of(steps[1]).exists()
        return steps[1].selectExpr("id * 2 as id")

    places = []
    result = distilled(lambda: (df := build(), places.extend(map(folder_of, steps)))[0], "result")
    assert sorted(r["id"] for r in result.collect()) == [6, 8]
    assert not any(p.exists() for p in places)
    assert before.count() == 5


def test_sample_is_slightly_larger_than_wanted(spark):
    rows = spark.range(100_000)
    assert 1_000 < rows.filter(in_sample(F.col("id"), 100_000, 1_000)).count() < 1_400
    assert rows.filter(in_sample(F.col("id"), 100_000, 99_999)).count() == 100_000
