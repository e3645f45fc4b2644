"""Text-format readers: round trips and malformed lines.  All file contents are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recoflow.sources import text_formats as tf
from recoflow.sources.mail import read_text_folders


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_ratings_csv(spark, scratch):
    p = _write(scratch, "ratings.csv", "1,10,4.0,1000\n2,11,3.5,1001\n")
    rows = tf.read_ratings_csv(spark, p).collect()
    assert [tuple(r) for r in rows] == [(1, 10, 4.0, 1000), (2, 11, 3.5, 1001)]
    h = _write(scratch, "ratings_h.csv", "userId,movieId,rating,timestamp\n1,10,4.0,1000\n")
    assert tf.read_ratings_csv(spark, h, header=True).count() == 1
    for bad in ["1,10,4.0\n", "1,10,x,1000\n", "1,10,4.0,1000,9\n"]:
        b = _write(scratch, "bad.csv", bad)
        with pytest.raises(Exception):
            tf.read_ratings_csv(spark, b).collect()
    e = _write(scratch, "empty.csv", "")
    assert tf.read_ratings_csv(spark, e).count() == 0


def test_movies_csv(spark, scratch):
    p = _write(scratch, "movies.csv", '1,"Heat, The (1995)",Action\n2,Plain (2000),Drama|Crime\n2,Dup,X\n')
    got = sorted(tuple(r) for r in tf.read_movies_csv(spark, p).collect())
    assert got == [(1, "Heat, The (1995)"), (2, "Dup"), (2, "Plain (2000)")]
    cut = sorted(tuple(r) for r in tf.read_movies_csv(spark, p, cut_at_comma=True).collect())
    assert cut[0] == (1, '"Heat')
    b = _write(scratch, "bad_movies.csv", "x,Title\n")
    with pytest.raises(Exception):
        tf.read_movies_csv(spark, b).collect()


def test_plays_aliases_and_lines(spark, scratch):
    p = _write(scratch, "plays.txt", "1 100 5\n2 101 3000000000\n")
    assert [tuple(r) for r in tf.read_plays_txt(spark, p).collect()] == [(1, 100, 5), (2, 101, 3000000000)]
    b = _write(scratch, "bad_plays.txt", "1 100\n")
    with pytest.raises(Exception):
        tf.read_plays_txt(spark, b).collect()
    a = _write(scratch, "aliases.txt", "5\t6\n\t7\n8\t9\n")
    got_aliases = [tuple(r) for r in tf.read_aliases_txt(spark, a).collect()]
    assert sorted(got_aliases, key=lambda r: (r[0] is None, r[0] or 0)) == [(5, 6), (8, 9), (None, 7)]
    lines = _write(scratch, "artists.txt", "1\tA\n2\tB\n\n")
    got = tf.read_lines(spark, lines).orderBy("line_id").collect()
    assert [r["line"] for r in got] == ["1\tA", "2\tB", ""]
    assert len({r["line_id"] for r in got}) == 3


def test_examples_and_features(spark, scratch):
    p = _write(scratch, "data.txt", "1,1,1,2,1\n2,2,1,1,0\n")
    ex = tf.read_examples_csv(spark, p).collect()
    assert [r["label"] for r in ex] == [1.0, 0.0]
    f = _write(scratch, "input.txt", "2.0,2.0,1.0,1.0\n")
    assert tuple(tf.read_features_csv(spark, f).first()) == (2.0, 2.0, 1.0, 1.0)
    b = _write(scratch, "bad_data.txt", "1,1,1\n")
    with pytest.raises(Exception):
        tf.read_examples_csv(spark, b).collect()
    o = _write(scratch, "sports.csv", '1,Yes,"Sunny",Hot,High,Weak\n')
    assert tf.read_observations_csv(spark, o).first()["outlook"] == "Sunny"


def test_text_folders(spark, scratch):
    # Made-up messages: CRLF line ends, no final newline, a trailing space, a blank line.
    _write(f"{scratch}/ham", "m1.txt", "Subject: hi\r\nline two  \r\nlast")
    _write(f"{scratch}/ham", "m2.txt", "Subject: \r\n\r\nend\r\n")
    _write(f"{scratch}/spam", "s1.txt", "Subject: buy\nnow")
    df = read_text_folders(spark, {"ham": f"{scratch}/ham", "spam": f"{scratch}/spam"})
    rows = sorted((os.path.basename(r["path"]), r["class_name"], r["line_no"], r["text"])
                  for r in df.collect())
    assert rows == [("m1.txt", "ham", 1, "Subject: hi"), ("m1.txt", "ham", 2, "line two  "),
                    ("m1.txt", "ham", 3, "last"), ("m2.txt", "ham", 1, "Subject: "),
                    ("m2.txt", "ham", 2, ""), ("m2.txt", "ham", 3, "end"),
                    ("s1.txt", "spam", 1, "Subject: buy"), ("s1.txt", "spam", 2, "now")]
    assert df.where(F.col("class_name") == "spam").count() == 2


def test_text_inputs_feed_the_jobs(spark, scratch):
    from recoflow.plans import movies
    # Made-up ratings and catalogue in the plain-text formats.
    lines = "".join(f"{u},{m},{(u * m) % 5 + 1}.0,{1000 + u * 7 + m}\n"
                    for u in range(1, 30) for m in range(1, 15) if (u + m) % 3)
    r = _write(f"{scratch}/in", "ratings.csv", lines)
    c = _write(f"{scratch}/in", "movies.csv", "".join(f'{m},"Film {m}, The (2001)",Drama\n'
                                                    for m in range(1, 15)))
    tables = f"{scratch}/tables"
    tf.read_ratings_csv(spark, r).write.parquet(f"{tables}/movie_ratings.parquet")
    tf.read_movies_csv(spark, c).write.parquet(f"{tables}/movies.parquet")
    seeds = movies.onboarding_movie_seeds(spark, tables).collect()
    assert len(seeds) == 10
    assert all(s["title"].startswith("Film ") for s in seeds)
    assert movies.latest_ratings(spark, tables).count() == len(lines.splitlines())
