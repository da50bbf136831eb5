"""The text index when different texts share a key."""

from collections import Counter

from pyspark.sql import functions as F

from meterflow.llm.exact_dedup import look_up


def test_texts_that_share_a_key_are_told_apart(spark):
    texts = [(n, f"text {n % 30}") for n in range(300)]
    sizes = Counter(text for _, text in texts)
    last = {text: n for n, text in texts}
    rows = spark.createDataFrame(texts, "id int, body string")
    # Three keys for thirty texts; one key is negative, so that the directory has several buckets.
    keyed = rows.withColumn("key", (F.substring("body", 6, 2).cast("bigint") % 3 - 1) * (1 << 61))
    found = {r.id: r for r in look_up(keyed, bucket_rows=1).collect()}
    assert len(found) == 300
    for n, text in texts:
        assert (found[n].keep_id, found[n].group_size, found[n].kept) == (last[text], sizes[text], last[text] == n)
