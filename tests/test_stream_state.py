import datetime as dt
from pathlib import Path

from demandcast.session import new_run_folder
from demandcast.sources.tables import POSTS
from demandcast.streaming import jobs


def test_a_restart_drops_posts_seen_before_and_stores_only_new_ids(spark, tmp_path):
    def arrive(first: int, last: int) -> None:
        made_up = {"posted_at": dt.datetime(2024, 1, 5, 9), "label": "positive", "text": "made up for this test", "author": "a", "lang": "en"}
        rows = [tuple({**made_up, "post_id": i}.get(f.name) for f in POSTS.fields) for i in range(first, last)]
        spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/posts")

    before = {name: spark.conf.get(name, None) for name in jobs.STATE_STORE}
    out = new_run_folder(spark, "stream-test")
    for first, last in ((0, 10), (5, 14)):
        arrive(first, last)
        found = jobs.streaming_daily_sentiment(spark, f"{tmp_path}/posts", out).collect()
        assert [(r.Date, r.Positive_Count) for r in found] == [(dt.date(2024, 1, 5), last)]
    assert list(Path(out.removeprefix("file:")).glob("_checkpoint/state/**/*.changelog"))
    assert {name: spark.conf.get(name, None) for name in jobs.STATE_STORE} == before
