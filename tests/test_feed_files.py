"""Raw feed files, plain and gzip-compressed, in batch and as a stream; all messages are made up."""

import gzip
import json
import os

from posttrends.operators import ingest as I
from posttrends.plans.ingest import load_feed_files
from posttrends.schemas import FEED_LINE_SCHEMA, FILE_HASHTAGS_SCHEMA, FILE_POSTS_SCHEMA
from posttrends.sources.tables import read_partitioned
from posttrends.streaming import jobs as S

T0 = 1709542800000


def message(i, **more):
    return json.dumps({"id_str": str(i), "timestamp_ms": str(T0 + i * 2_000_000), "text": f"naïve post, {i}",
                       "user": {"id_str": f"{i % 3}", "screen_name": "u"}, **more}, ensure_ascii=bool(i % 2))


FILES = {
    "h+00/a b.jsonl": [message(0), "", message(1, entities={"hashtags": [{"text": "x"}, {"text": "y"}]}), '{"cut'],
    "h+01/c.jsonl": [message(2), message(2), message(3) + "\r\n" + message(4) + "\r" + message(5), "{}\nnot json"],
    "d%20.jsonl": [message(6)],
    "empty.jsonl": [],
}


def write_files(folder, packed):
    for name, lines in FILES.items():
        path = f"{folder}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        text = "\n".join(lines).encode()
        with gzip.open(path + ".gz", "wb") if name in packed else open(path, "wb") as out:
            out.write(text)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_files_give_the_posts_of_their_lines(spark, scratch):
    lines = [(None, None, name, part) for name, values in FILES.items() for value in values
             for part in value.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    parsed = I.parse_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA))
    posts = rows(I.to_posts(parsed, line="batch_file"))
    tags = rows(I.to_hashtags(parsed, line="batch_file"))
    assert len(posts) == 8 and len(tags) == 2
    for i, packed in enumerate([(), ("h+00/a b.jsonl", "d%20.jsonl"), tuple(FILES)]):
        write_files(f"{scratch}/feed{i}", packed)
        got = load_feed_files(spark, f"{scratch}/feed{i}", f"{scratch}/out{i}")
        assert rows(got["posts"]) == posts and rows(got["hashtags"]) == tags
    S.wait_all(S.start_file_ingest(spark, f"file://{scratch}/feed1", f"{scratch}/live", f"{scratch}/ckpt", max_files_per_trigger=1))
    assert rows(read_partitioned(spark, f"{scratch}/live/posts", FILE_POSTS_SCHEMA)) == posts
    assert rows(read_partitioned(spark, f"{scratch}/live/hashtags", FILE_HASHTAGS_SCHEMA)) == tags
